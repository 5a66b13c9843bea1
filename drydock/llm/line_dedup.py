"""Repeated runs of lines, found with a suffix array over line ids.

Every document is a sequence of line ids.  Distributed prefix doubling ranks
its suffixes by their first 1, 2, 4, ... lines; suffixes of equal rank share a
prefix and form an interval of the suffix array.  Only lines and prefixes
that occur more than once stay in play, so each round has fewer rows.  A run
of lines belongs to the interval named by the ranks of two overlapping
prefixes that cover it; the first copy in an interval stays and later copies
are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drydock.llm.tables import settle

CELLS = 12  # bits of a second key by which totals are taken, so that no window spans all rows


def line_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line with a word: its document, number, id and words."""
    # Most texts have single blanks only; the others are tidied as a whole.  Hashed before lines multiply the rows.
    tidy = F.when(F.col(text).rlike(r"[^\S\n ]|  "), F.regexp_replace(text, r"[^\S\n]+", " ")).otherwise(F.col(text))
    texts = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), tidy.alias("tidy"))
    lines = texts.select("doc", "version", F.posexplode(F.split("tidy", "\n")).alias("line", "content"))
    blanks = F.octet_length("content") - F.octet_length(F.replace("content", F.lit(" "), F.lit("")))
    return lines.withColumn("content", F.trim("content")).filter("content != ''").select(
        "doc", "version", "line", F.xxhash64("content").alias("id"), (blanks + 1).cast("int").alias("words")
    )


def rank_pairs(pairs: DataFrame, shift: int) -> DataFrame:
    """Rank the distinct pairs (a, b): rank ``a`` plus the suffixes in its interval with a smaller ``b``.

    ``pairs`` has ``n`` suffixes for each pair.  ``b`` is cut into cells of
    ``2 ** shift`` values; totals of cells come first, then those within.
    """
    celled = pairs.withColumn("cell", F.shiftright("b", shift))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy("a", "cell").agg(F.sum("n").alias("total"))
    cells = cells.select("a", "cell", F.coalesce(F.sum("total").over(before(Window.partitionBy("a").orderBy("cell"))), F.lit(0)).alias("lower"))
    within = F.coalesce(F.sum("n").over(before(Window.partitionBy("a", "cell").orderBy("b"))), F.lit(0))
    return celled.withColumn("within", within).join(cells, ["a", "cell"]).select("a", "b", (F.col("a") + F.col("lower") + F.col("within")).alias("rank"))


def rank_suffixes(lines: DataFrame, rounds: int) -> DataFrame:
    """Add ``r0``, ``r1``, ...: ranks of each suffix by its first 1, 2, 4, ... lines, null where these occur once."""
    document = Window.partitionBy("doc", "version", "stretch").orderBy("line")
    # The first letters of the order are the lines' ids themselves.
    ranked, a, b, shift = lines, F.lit(0).cast("long"), F.col("id"), 64 - CELLS
    for level in range(rounds + 1):
        paired = ranked.withColumns({"a": a, "b": b})
        groups = paired.filter("a is not null and b is not null").groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1")
        ranks = rank_pairs(groups, shift).withColumnRenamed("rank", f"r{level}")
        ranked = settle(paired.join(ranks, ["a", "b"], "left").drop("a", "b"))
        if level == 0:
            # A run can't cross a line that occurs once: stretches between such lines are sequences of their own.
            known = ranked.filter("r0 is not null")
            place = F.row_number().over(Window.partitionBy("doc", "version").orderBy("line"))
            ranked = known.withColumn("stretch", F.col("place") - place)
            size = max(known.count(), 1)
            shift = max(0, size.bit_length() - CELLS)
        a, b = F.col(f"r{level}"), F.lead(f"r{level}", 1 << level).over(document)
    return ranked


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Later copies of runs of lines with at least ``min_words`` words: ``doc``, ``version``, ``first`` and ``last`` line.

    The first copy is the one in the smallest key.  Runs may overlap; together
    they cover every maximal repeated run.
    """
    everyone = settle(line_table(docs, key, text))
    # Rows that repeat key and text are one document, so each of its lines counts once.
    inside = Window.partitionBy("doc", "version").orderBy("line")
    everyone = everyone.withColumns({"place": F.dense_rank().over(inside), "previous": F.lag("line").over(inside)})
    everyone = everyone.filter("previous is null or previous < line").drop("previous")
    levels = max(min_words, 1).bit_length() - 1
    ranked = rank_suffixes(everyone, levels)

    stretch = Window.partitionBy("doc", "version", "stretch")
    ordered = stretch.orderBy("line")
    upto = ranked.withColumn("upto", F.sum("words").over(ordered))
    # Ranks of the prefixes that begin here, and of those that end here.
    ends = {f"e{k}": F.lag(f"r{k}", (1 << k) - 1).over(ordered) if k else F.col("r0") for k in range(levels + 1)}
    placed = upto.withColumns({**ends, "from": F.col("upto") - F.col("words")})
    begin = F.struct("place", "line", "from", *[f"r{k}" for k in range(levels + 1)])
    end = F.struct("place", "line", "upto", *[f"e{k}" for k in range(levels + 1)])
    # The shortest run of enough words from each line onwards, and up to each line.
    onwards = F.last(end).over(stretch.orderBy("from").rangeBetween(0, min_words - 1))
    backwards = F.first(begin).over(stretch.orderBy("upto").rangeBetween(1 - min_words, 0))
    found = placed.withColumns({"begin": begin, "onwards": onwards, "backwards": backwards, "end": end})
    run = lambda first, last: F.struct(F.col(first).alias("begin"), F.col(last).alias("end"))
    runs = found.select("doc", "version", F.explode(F.array(run("begin", "onwards"), run("backwards", "end"))).alias("run"))
    lines = F.col("run.end.place") - F.col("run.begin.place") + 1
    name: Column = F.lit(None)
    for k in range(levels + 1):
        covers = lines.between(1 << k, (2 << k) - 1)
        name = F.when(covers, F.struct(lines.alias("lines"), F.col(f"run.begin.r{k}").alias("head"), F.col(f"run.end.e{k}").alias("tail"))).otherwise(name)
    named = runs.filter(F.col("run.end.upto") - F.col("run.begin.from") >= min_words).select(
        "doc", "version", F.col("run.begin.line").alias("first"), F.col("run.end.line").alias("last"), name.alias("name")
    ).filter("name.head is not null and name.tail is not null").distinct()
    named = settle(named)
    at = F.struct("doc", "version", "first")
    kept = named.groupBy("name").agg(F.min(at).alias("kept"), F.count("*").alias("n")).filter("n > 1").select("name", "kept")
    return named.join(kept, "name").filter(at != F.col("kept")).select("doc", "version", "first", "last")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Delete later copies of repeated runs of lines; adds ``lines_dropped``.

    A run counts from ``min_words`` words on, however many lines it has, so
    short common lines stay.  Lines are equal if they differ only in white
    space.  A document that is a later copy as a whole ends up empty.  Rows
    that repeat both key and text are one document and are treated alike; a
    null key is the smallest.  Null and empty texts stay as they are, as do
    other columns but ``lines_dropped``.
    """
    runs = repeated_runs(docs, key, text, min_words)
    spans = runs.groupBy("doc", "version").agg(F.collect_set(F.struct("first", "last")).alias("_spans"))
    # Columns of the documents may have any name, so they travel as one.
    named = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    joined = named.join(spans, named["key"].eqNullSafe(spans["doc"]) & (named["hash"] == spans["version"]), "left")
    joined = joined.withColumn("gone", F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["first"], s["last"])))))
    rest = F.array_join(F.filter(F.split(F.col("row").getField(text), "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    columns = {c: F.col("row").getField(c) for c in docs.columns}
    columns[text] = F.when(F.col("gone").isNotNull(), rest).otherwise(columns[text])
    columns["lines_dropped"] = F.coalesce(F.size("gone"), F.lit(0))
    return joined.select(*[value.alias(name) for name, value in columns.items()])
