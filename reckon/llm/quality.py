"""Quality rules: repetition and length limits, then distance to the profile of the text's language.

A text in a natural language spends its characters on letters, spaces and punctuation in
stable shares, and a stable share of its words are the language's commonest ones. Tables,
symbol noise, shouting and keyword lists do not. ``judge`` measures both histograms of each
document and compares them with those of its language by the Jensen-Shannon distance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.frames import WORD_BREAK, pack, read, stored, unpack

# The commonest short words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "das", "mit", "ist", "im", "nicht", "ein", "eine"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "dans"],
}
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """When a document is rejected.

    ``min_words`` and ``max_repeat_percent`` (words inside repeated five-word windows) hold
    for every text. The distances lie between 0 and 1 and count only from ``guard_chars``
    characters and ``guard_words`` words up: shorter texts have too few for a histogram.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    guard_chars: int = 150
    guard_words: int = 60
    max_character_distance: float = 0.2
    max_word_distance: float = 0.4


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in the regular-expression class body ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _times(words: str, word: str) -> Column:
    return (F.size(words) - F.size(F.array_remove(words, word))).cast("double")


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more in ``windows``."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), ranked)


def measure(documents: DataFrame) -> DataFrame:
    """Packed documents with the counts and histograms that the rules read.

    A null text counts as empty. ``characters`` holds the shares of spaces, capitals, symbols,
    punctuation, letters outside ASCII and all others; ``common`` those of each common word of
    the document's language and of all other words, and is null where the language has no list.
    """
    words_of = F.array_remove(F.split("text", WORD_BREAK), "")
    lines_of = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    table = pack(documents, text=F.coalesce("text", F.lit("")), lang=F.col("lang"))
    table = table.select("*", words_of.alias("words"), lines_of.alias("lines"))
    table = table.select(
        "row", "text", "lang", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("words", lambda w: w.isin(listed)).alias("hits"))
    n = F.size("hashes")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<long>"))
    table = table.withColumn("windows", windows).withColumn("ranked", _repeated_words(F.col("windows")))
    again = F.sort_array(F.transform(F.filter("ranked", lambda w, k: (
        F.coalesce(F.get("ranked", k + 1)["h"] == w["h"], F.lit(False))
        | F.coalesce(F.when(k > 0, F.get("ranked", k - 1)["h"]) == w["h"], F.lit(False)))), lambda w: w["i"]))
    table = table.withColumn("again", again)
    covered = F.aggregate(
        F.transform("again", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("again", k + 1) - i, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, width: total + width)
    spaces, symbols = F.length("text") - F.col("word_chars"), F.col("n_symbols")
    capitals, marks = _count_of(F.col("text"), "A-Z"), _count_of(F.col("text"), r".,;:!?'\"()-")
    foreign = F.octet_length("text") - F.length("text")
    rest = F.greatest(F.length("text") - spaces - symbols - capitals - marks - foreign, F.lit(0))
    counts = F.array(*[c.cast("double") for c in (spaces, symbols, capitals, marks, foreign, rest)])
    common = F.lit(None).cast("array<double>")
    for language, words in COMMON_WORDS.items():
        found = [_times("hits", w) for w in words]
        common = F.when(F.col("lang") == language, F.array(*found)).otherwise(common)
    table = table.select("row", "text", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).alias("n_repeat_words"), counts.alias("counts"),
                         common.alias("found"))
    share = lambda a, total: F.transform(a, lambda x: x / F.greatest(total, F.lit(1)))
    total = F.aggregate("found", F.lit(0.0), lambda s, x: s + x)
    return table.select(
        "row", "lang", F.length("text").alias("n_chars"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", share("counts", F.aggregate("counts", F.lit(0.0), lambda s, x: s + x)).alias("characters"),
        share(F.concat("found", F.array(F.col("n_words") - total)), F.col("n_words")).alias("common"))


def _base_failed(limits: Limits) -> Column:
    return ((F.col("n_words") < limits.min_words)
            | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))


def _guarded(limits: Limits) -> Column:
    return (F.col("n_chars") >= limits.guard_chars) & (F.col("n_words") >= limits.guard_words)


def references(measured: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The usual histograms of each listed language: each bin's median share over all measured documents.

    Documents below the guards don't count. Medians keep the profile that of the language as
    long as most of its documents are written in it. Texts with equal histograms count once, so
    a text copied many times doesn't weigh more. At most one row for each listed language.
    """
    usable = measured.where(_guarded(limits) & F.col("common").isNotNull())
    bins = {"characters": 6, "common": 1 + max(map(len, COMMON_WORDS.values()))}
    medians = [F.array(*[F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000) for i in range(n)]).alias(f"usual_{name}")
               for name, n in bins.items()]
    return usable.select("lang", "characters", "common").distinct().groupBy("lang").agg(*medians)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length whose shares add up to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge(measured: DataFrame, usual: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measured documents with whether each is kept, given the languages' ``references``.

    Adds to the documents' columns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``character_distance``, ``word_distance`` (null where not
    compared) and ``kept``. Null and empty texts fail the base rules. Texts shorter than the
    guards, and those in a language without a reference, are judged by the base rules alone.
    """
    measured = measured.join(
        F.broadcast(usual.withColumnRenamed("lang", "reference")), F.col("lang") == F.col("reference"), "left")
    compared = _guarded(limits)
    measured = measured.select(
        "*", _base_failed(limits).alias("base_failed"),
        F.when(compared, js_distance(F.col("characters"), F.col("usual_characters"))).alias("character_distance"),
        F.when(compared, js_distance(F.col("common"), F.col("usual_common"))).alias("word_distance"))
    near = ((F.coalesce("character_distance", F.lit(0.0)) <= limits.max_character_distance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= limits.max_word_distance))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "character_distance", "word_distance"]
    return unpack(measured, **{c: F.col(c) for c in shown}, kept=~F.col("base_failed") & near)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document under ``root``, without the texts."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang")
    measured = measure(documents)
    measured = stored(measured.withColumn("row", F.struct("row.doc_id")))
    return judge(measured, references(measured))


def drop_poor(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that the quality rules keep, unchanged. ``root`` is not read."""
    measured = stored(measure(documents))
    return judge(measured, references(measured)).where("kept").select(*[F.col(f"`{c}`") for c in documents.columns])
