"""Quality rules whose limits adapt to each language and source.

Every rule measures a ratio per document. Counts of logarithmic buckets form a
quantile sketch per language and source; sketches merge by adding counts, so a
source with few documents borrows its language's, and new data needs no second
look at old data. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .common import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 5
# A document fails a rule beyond the median plus SPREADS times the distance from the median to the
# third quartile (for low values: to the first). Where most documents agree, a spread counts as
# at least the value given here, for word length as a share of the median. These are small
# enough for each rule to reject texts that the minimum rules let through.
SPREADS = 8.0
LEAST_SPREAD = {"word_length": 0.06, "symbol_ratio": 0.005, "dup_line_ratio": 0.025, "repeat_ratio": 0.0125}
# Bucket 0 holds values up to SMALLEST; the others differ by 1/BUCKETS of the natural logarithm.
BUCKETS = 32
SMALLEST = 1e-4


def measure_quality(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Returns ``doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines``, the last for lines with a word. Null, empty and blank
    texts have no words and no lines.
    """
    keys = ["doc_id", "lang", "source"]
    split = docs.select(*keys, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        *keys, "text", F.expr(f"trim(BOTH '{WHITE_SPACE}' FROM text)").alias("trimmed")).select(
        *keys,
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", WORD_BREAK))
        .alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
        F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines"]
    hashed = split.select(
        *keys, "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1),
                                                     lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("hashes"))
    # Only texts that repeat a window sort their windows; equal ones then stand side by side.
    ordered = hashed.select(*keys, *counts, F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    paired = ordered.select(*keys, *counts, "ordered", F.zip_with(
        F.slice("ordered", F.lit(2), F.size("ordered") - 1), F.slice("ordered", F.lit(1), F.size("ordered") - 1),
        lambda b, a: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))).alias("pairs"))
    starts = paired.select(*keys, *counts, F.array_sort(F.array_distinct(F.flatten(
        F.filter("pairs", lambda p: p.isNotNull())))).alias("starts"))
    walked = F.aggregate("starts", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
        (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last")))
    return starts.select(*keys, *counts[:4], F.coalesce(walked["words"], F.lit(0)).cast("long").alias("n_repeat_words"),
                         "n_lines")


def apply_quality_rules(docs: DataFrame, least_documents: int = 200) -> DataFrame:
    """Judge every document by fixed minimum rules and by limits learned from its peers.

    ``base_failed`` is true below 10 words or where over 20 % of the words lie in
    repeated five-word windows. ``kept`` is false for those, and for documents whose
    word length, symbol share, repeated-line share or repeated-word share lies far
    outside what documents of the same language and source have. Groups under
    ``least_documents`` use the limits of their language.

    Null languages and sources form groups of their own. Equal rows get equal
    verdicts, each its own row; an empty table gives no rows.
    """
    measured = staged(measure_quality(docs), "quality-measures").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    sketch = staged(quantile_sketch(measured.where("not base_failed")), "quality-sketch")
    limits = rule_limits(sketch, least_documents)
    inside = F.lit(True)
    for rule, ratio in _ratios().items():
        inside = inside & F.coalesce(ratio.between(F.col(f"low.{rule}"), F.col(f"high.{rule}")), F.lit(True))
    rows = measured.alias("d").join(limits.alias("l"), F.col("d.lang").eqNullSafe(F.col("l.lang"))
                                    & F.col("d.source").eqNullSafe(F.col("l.source")), "left")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & inside).alias("kept"))


def _ratios() -> dict[str, Column]:
    """What the learned limits apply to. One symbol, one repeated line and one repeated window
    are not counted, as they would weigh too much in a short text."""
    def beyond(count: str, free: int) -> Column:
        return F.greatest(F.col(count) - free, F.lit(0))
    return {"word_length": F.try_divide("word_chars", "n_words"),
            "symbol_ratio": F.try_divide(beyond("n_symbols", 1), "word_chars"),
            "dup_line_ratio": F.try_divide(beyond("n_dup_lines", 1), "n_lines"),
            "repeat_ratio": F.try_divide(beyond("n_repeat_words", 2 * WINDOW), "n_words")}


def quantile_sketch(measured: DataFrame) -> DataFrame:
    """Rows ``(lang, source, rule, bucket, n)``. Sketches of different data merge by adding ``n``."""
    values = measured.select("lang", "source", F.explode(F.create_map(
        *[x for rule, ratio in _ratios().items() for x in (F.lit(rule), ratio)])).alias("rule", "value"))
    bucket = F.when(F.col("value") <= SMALLEST, 0).otherwise(F.ceil(F.log(F.col("value") / SMALLEST) * BUCKETS))
    return values.groupBy("lang", "source", "rule", bucket.cast("int").alias("bucket")).agg(F.count("*").alias("n"))


def rule_limits(sketch: DataFrame, least_documents: int) -> DataFrame:
    """Per language and source two structs, ``low`` and ``high``, with a limit for every rule."""
    merged = sketch.groupBy("lang", "rule", "bucket").agg(F.sum("n").alias("n"))
    own, language = _quartiles(sketch, ["lang", "source"]), _quartiles(merged, ["lang"])
    both = own.alias("o").join(language.alias("g"), F.col("o.lang").eqNullSafe(F.col("g.lang"))
                               & (F.col("o.rule") == F.col("g.rule")))
    chosen = F.when(F.col("o.n") >= least_documents, F.col("o.quartiles")).otherwise(F.col("g.quartiles"))
    spread = F.create_map(*[F.lit(x) for item in LEAST_SPREAD.items() for x in item])[F.col("rule")]
    spread = spread * F.when(F.col("rule") == "word_length", F.col("q.mid")).otherwise(1.0)
    limits = both.select("o.lang", "o.source", "o.rule", chosen.alias("q")).select(
        "lang", "source", "rule",
        (F.col("q.mid") - SPREADS * F.greatest(F.col("q.mid") - F.col("q.first"), spread)).alias("low"),
        (F.col("q.mid") + SPREADS * F.greatest(F.col("q.third") - F.col("q.mid"), spread)).alias("high"))

    def side(name: str) -> Column:
        return F.struct(*[F.max(F.when(F.col("rule") == r, F.col(name))).alias(r) for r in LEAST_SPREAD]).alias(name)
    return limits.groupBy("lang", "source").agg(side("low"), side("high"))


def _quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    group = Window.partitionBy(*keys, "rule")
    ranked = sketch.withColumn("upto", F.sum("n").over(group.orderBy("bucket"))).withColumn("total", F.sum("n").over(group))
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(SMALLEST * F.exp((F.col("bucket") - 0.5) / BUCKETS))

    def quantile(share: float, name: str) -> Column:
        return F.min(F.when(F.col("upto") >= share * F.col("total"), value)).alias(name)
    return ranked.groupBy(*keys, "rule").agg(F.max("total").alias("n"), F.struct(
        quantile(0.25, "first"), quantile(0.5, "mid"), quantile(0.75, "third")).alias("quartiles"))
