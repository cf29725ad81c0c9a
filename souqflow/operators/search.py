"""Long lists of order searches, answered together over an inverted table of short text parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

GRAM = 5  # longest text part that is looked up


def _like_pattern(search: Column) -> Column:
    """The pattern that finds ``search`` anywhere; a backslash counts only before ``%``, ``_`` and itself."""
    tidy = F.regexp_replace(search, r"(?s)(\\[%_\\])|\\(.)|(\\)\z", "$1$2$3$3")
    return F.concat(F.lit("%"), F.lower(tidy), F.lit("%"))


def _grams_of_all(texts: Column, size: int) -> Column:
    return F.flatten(F.transform(texts, lambda text: _grams(text, F.lit(size))))


def _grams(text: Column, size: Column) -> Column:
    """All parts of ``text`` with ``size`` characters."""
    starts = F.when(F.char_length(text) >= size, F.sequence(F.lit(1), F.char_length(text) - size + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(text, at, size))


def answer_searches(searches: DataFrame, orders: DataFrame) -> DataFrame:
    """``search, orders, revenue, newest_order`` for each distinct text of ``searches`` (column ``search``).

    A text finds the orders whose number, customer name or phone contains it, ignoring case, with ``%`` and
    ``_`` as wildcards. Each text is looked up by its rarest part, and only orders that hold the part are
    compared with the whole text. Customers are compared once, not once per order. Texts without any
    letter to look up, such as ``%``, are compared with everything; there are few different ones.
    """
    asked = materialize(searches.select("search").distinct().withColumn("pattern", _like_pattern(F.col("search"))))
    words = F.filter(F.split(F.lower("search"), r"(?s)\\.|[%_]"), lambda w: w != "")
    parts = materialize(asked.select("search", "pattern", F.explode(F.flatten(F.transform(
        words, lambda w: _grams(w, F.least(F.char_length(w), F.lit(GRAM)))))).alias("gram")).distinct())
    sizes = [r[0] for r in parts.select(F.char_length("gram")).distinct().collect()]

    found = F.struct("created_at", "order_number")
    texts = orders.select("order_number", "created_at", "total", F.lower("order_number").alias("number"),
                          F.lower("customer_name").alias("name"), F.lower("phone").alias("phone"))
    people = texts.groupBy("name", "phone").agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"), F.max(found).alias("newest"))
    rows = people.select(F.lit(None).cast("string").alias("number"), "name", "phone", "orders", "revenue", "newest").unionByName(
        texts.select("number", "name", "phone", F.lit(1).cast("long").alias("orders"), F.col("total").alias("revenue"), found.alias("newest")))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))

    own = F.when(F.col("number").isNull(), F.array("name", "phone")).otherwise(F.array("number"))
    held = F.array_distinct(F.flatten(F.array(*[_grams_of_all(own, size) for size in sizes]))) if sizes \
        else F.array().cast("array<string>")
    index = materialize(rows.select("row", F.explode(held).alias("gram")).join(parts.select("gram").distinct(), "gram", "left_semi"))
    common = index.groupBy("gram").agg(F.count("*").alias("n"))
    rarest = parts.join(common, "gram", "left").groupBy("search", "pattern").agg(
        F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram"))

    def holds(text: str) -> Column:
        plain = ~F.col("search").rlike(r"[%_\\]")
        return F.coalesce(F.when(plain, F.col(text).contains(F.lower("search"))).otherwise(F.expr(f"{text} like pattern")), F.lit(False))

    # An order found by its customer is counted with the customer.
    by_person = holds("name") | holds("phone")
    matches = F.when(F.col("number").isNull(), by_person).otherwise(holds("number") & ~by_person)
    looked_up = rarest.join(index, "gram").join(rows, "row")
    compared = asked.join(parts.select("search").distinct(), "search", "left_anti").join(rows)
    columns = ["search", "orders", "revenue", "newest"]
    hits = looked_up.where(matches).select(*columns).union(compared.where(matches).select(*columns))
    sums = hits.groupBy("search").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.max("newest").alias("newest"))
    return asked.select("search").join(sums, "search", "left").select(
        "search", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        F.col("newest.order_number").alias("newest_order"))
