"""Physical plans keep filters and column pruning at the scan and broadcast only small sides."""

from textlode.plans import films, lexicon, samples


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_films_plan(spark, sf001):
    plan = _plan(films.rank_films(spark, sf001))
    assert "Not(EqualTo(user_id,0))" in plan
    assert "ReadSchema: struct<film_id:bigint,title:string>" in plan
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


def test_sample_stats_read_only_needed_columns(spark, sf001):
    plan = _plan(samples.column_stats(spark, sf001))
    # Identifiers and point names are never read for the statistics.
    assert "ReadSchema: struct<set_name:string,label:double,features:array<double>>" in plan


def test_sentence_scores_read_word_scores_that_are_stored(spark, sf001):
    plan = _plan(lexicon.sentence_similarity_lexicon(spark, sf001))
    # Neither the lexicon nor its word senses are part of the last step's plan.
    assert "Scan ExistingRDD" in plan and "define" not in plan
