"""Western-text tokenisers and token-array transformers (pyspark.ml where it fits)."""

from __future__ import annotations

from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# English stop words dropped from film-title terms.
ENGLISH_STOP_WORDS = [
    "the", "a", "an", "of", "or", "in", "for", "by", "on", "but", "is", "not", "with", "as", "was",
    "if", "they", "are", "this", "and", "it", "have", "from", "at", "my", "be", "that", "to", "what",
    "which",
]


def tokenize_whitespace(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-case and split at each white space character; trailing empty pieces dropped.

    Empty text therefore has no tokens (the tokenizer alone would return one empty piece).
    """
    # The transformer's function must never see a null, whatever order filters run in.
    safe = df.withColumn("_tokenizer_in", F.coalesce(F.col(text), F.lit("")))
    tokenized = Tokenizer(inputCol="_tokenizer_in", outputCol=out).transform(safe).drop("_tokenizer_in")
    return tokenized.withColumn(
        out, F.when(F.coalesce(F.col(text), F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.col(out))
    )


def regex_tokenize(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Lower-case, split at every character outside [A-Za-z0-9_], drop empty pieces."""
    pieces = F.split(F.lower(F.col(text)), "[^A-Za-z0-9_]", -1)
    return df.withColumn(out, F.filter(pieces, lambda t: t != ""))


def english_terms(df: DataFrame, text: str, out: str = "terms", stop_words: list[str] | None = None) -> DataFrame:
    """Content terms: split at non-word runs, lower-case, drop digits, stop words and short pieces."""
    stops = [F.lit(w) for w in (stop_words or ENGLISH_STOP_WORDS)]
    pieces = F.transform(F.split(F.col(text), "[^A-Za-z0-9_]+", -1), lambda t: F.lower(t))
    kept = F.filter(
        pieces,
        lambda t: (F.char_length(t) >= 3) & ~t.rlike("[0-9]") & ~t.isin(*stops),
    )
    return df.withColumn(out, kept)


def remove_stop_words(df: DataFrame, tokens: str, stop_words: list[str], out: str = "filtered") -> DataFrame:
    """Drop tokens equal to a stop word ignoring case; kept tokens keep order, case and repeats."""
    safe = df.withColumn("_remover_in", F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    remover = StopWordsRemover(inputCol="_remover_in", outputCol=out, stopWords=stop_words, caseSensitive=False)
    return remover.transform(safe).drop("_remover_in")


def word_ngrams(df: DataFrame, tokens: str, n: int = 2, out: str = "ngrams") -> DataFrame:
    """Runs of n adjacent tokens joined by one space."""
    safe = df.withColumn("_ngram_in", F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    return NGram(n=n, inputCol="_ngram_in", outputCol=out).transform(safe).drop("_ngram_in")
