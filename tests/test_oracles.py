"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from textlode.plans import films, lexicon, news, samples

TABLES = ["ratings", "films", "dict_entries", "concepts", "sememes", "samples", "news_lines"]

CASES = [
    (films.rating_summary, films.RATING_SUMMARY_SQL),
    (films.read_film_catalogue, films.FILM_CATALOGUE_SQL),
    (films.unrated_films, films.UNRATED_FILMS_SQL),
    (films.modulo_split, films.MODULO_SPLIT_SQL),
    (films.rank_films, films.RANK_FILMS_SQL),
    (films.similar_films, films.SIMILAR_FILMS_SQL),
    (lexicon.read_dictionary, lexicon.READ_DICTIONARY_SQL),
    (lexicon.read_concepts, lexicon.READ_CONCEPTS_SQL),
    (lexicon.read_sememes, lexicon.READ_SEMEMES_SQL),
    (lexicon.lexicon_types, lexicon.LEXICON_TYPES_SQL),
    (samples.column_stats, samples.COLUMN_STATS_SQL),
    (samples.binarize_features, samples.BINARIZE_FEATURES_SQL),
    (samples.slice_features, samples.SLICE_FEATURES_SQL),
    (samples.read_sample_vectors, samples.READ_SAMPLE_VECTORS_SQL),
    (samples.pearson_label_feature, samples.PEARSON_LABEL_FEATURE_SQL),
    (films.regex_tokenize, films.REGEX_TOKENIZE_SQL),
    (films.english_terms, films.ENGLISH_TERMS_SQL),
    (news.read_labeled_news, news.READ_LABELED_NEWS_SQL),
    (news.word_ngrams, news.WORD_NGRAMS_SQL),
    (news.tokenize_whitespace, news.TOKENIZE_WHITESPACE_SQL),
    (news.remove_stop_words, news.REMOVE_STOP_WORDS_SQL),
    (news.class_hot_words, news.CLASS_HOT_WORDS_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, root_name, job, sql, scratch):
    root = os.path.join(data_root, root_name)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    want = con.execute(sql).fetchall()
    kwargs = {"out_dir": scratch} if "out_dir" in job.__code__.co_varnames else {}
    got = [tuple(r) for r in job(spark, root, **kwargs).collect()]
    assert _rows(got) == _rows(want)
