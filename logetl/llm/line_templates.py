"""Boilerplate lines: templates that recur across documents are dropped.

Lines are sorted into a tree of fixed depth, first by their number of tokens,
then by their leading tokens; tokens are what lies between blanks, and one with a
digit counts as a variable field.
Within a leaf, the rest of the line is cut into blocks at fixed places. A block
that many documents share at its place is constant, any other is a variable
field. The leaf and all constant blocks together are the line's template. It must
recur as a whole: common words recur at any place, but seldom together. A line
with another name or amount in it is still found.

Near copies of a document share its lines too, which makes none of them
boilerplate. Texts that share most of their word sequences are therefore found
first, and count as one document wherever documents are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, without
from logetl.llm.components import connected_components
from logetl.sources.workspace import held_twice

#: Leading tokens that lead to a leaf.
DEPTH = 2
BLOCKS = 8
FIELD = "<*>"
#: Tokens from which on a line is too long for two documents to hold it by chance.
LONG = 20
#: Least hashes of three-word sequences that stand for a text; shorter texts are compared in full.
SKETCH = 128
#: Hashes of a sketch under which a text looks for its copies.
KEYS = 16
#: Common share of all sequences of two texts from which on they are copies: each holds two thirds of the other.
ALIKE = 0.5
#: Rows up to which the smaller side of a join is sent to all tasks, so that the larger one is not shuffled.
SENT = 1_000_000


def _masked(text: Column) -> Column:
    """``text`` with a mark in place of each token that holds a digit."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*", FIELD)).otherwise(text)


def _leaves(df: DataFrame, min_tokens: int) -> DataFrame:
    """(doc, at, line, count, long, leaf) for every line of ``min_tokens`` or more; only leading tokens are read."""
    line, count = F.col("line"), F.col("count")
    return (
        df.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.lit(min_tokens < 2) | (F.octet_length(F.substring_index(line, " ", max(min_tokens - 1, 0))) < F.octet_length(line)))
        .withColumn("count", F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
        .select("*", (count >= LONG).alias("long"), F.xxhash64(count, _masked(F.substring_index(line, " ", DEPTH))).alias("leaf"))
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """(doc, at, long, leaf, blocks) for ``lines`` with their leaves."""
    count, leaf, step = F.col("count"), F.col("leaf"), F.greatest(F.ceil((F.col("count") - DEPTH) / BLOCKS), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(DEPTH + 1), F.greatest(count, F.lit(DEPTH + 1)), step)
    # As the variable of a function, the tokens are cut once for all blocks.
    tokens = F.array(F.split(_masked(F.col("line")), " "))
    blocks = F.transform(tokens, lambda t: F.transform(starts, lambda i: F.xxhash64(leaf, i, F.slice(t, i, step))))
    return lines.select("doc", "at", "long", "leaf", F.get(blocks, F.lit(0)).alias("blocks"))


def _shared_leaves(lines: DataFrame, holder: Column, min_docs: int) -> DataFrame:
    """(leaf) for leaves that may hold a recurring line: it has enough lines, and not all of one ``holder`` (long)."""
    counts = lines.groupBy("leaf", "long").agg(F.min(holder).alias("least"), F.max(holder).alias("most"), F.count("*").alias("lines"))
    return counts.where((F.col("least") < F.col("most")) & (F.col("long") | (F.col("lines") >= min_docs))).select("leaf")


def _sent(rows: DataFrame) -> tuple[DataFrame, bool]:
    """``rows``, computed once, and whether they are few enough to be sent to all tasks of a join; more are shuffled."""
    rows = held_twice(rows)
    few = rows.count() <= SENT
    return (F.broadcast(rows) if few else rows), few


def _copies(texts: DataFrame) -> DataFrame:
    """(node, family) for every text (columns doc, text) that has near copies; family is the same for all of them.

    ``node`` is the hash of doc. Every text is compared with the least text under
    each of its keys, so the number of comparisons grows with the number of texts,
    not with its square.
    """
    words = F.split(F.translate("text", "\n", " "), " ")

    def hashes(words: Column) -> Column:
        # Half of each hash tells the sequences of two texts apart, and halves what is shuffled.
        first = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1)))
        return F.transform(first, lambda word, i: F.shiftright(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), 32).cast("int"))

    sketch = F.slice(F.sort_array(F.array_distinct(F.get(F.transform(F.array(words), hashes), F.lit(0)))), 1, SKETCH)
    # Computed beforehand, a text that very many others are compared with is dealt out to several tasks.
    sketches = held_twice(
        texts.where("text is not null")
        .select(F.xxhash64("doc").alias("node"), sketch.alias("sketch"))
        .groupBy("node")
        .agg(F.first("sketch").alias("sketch"))
    )
    keys = sketches.select("node", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    least = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").drop("most")
    pairs = keys.join(least, "key").where("node > least").select("node", "least").distinct()
    other = sketches.select(F.col("node").alias("least"), F.col("sketch").alias("other"))
    both = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    common = F.size(F.array_intersect(both, F.array_intersect("sketch", "other")))
    links = pairs.join(sketches, "node").join(other, "least").where(common >= ALIKE * F.size(both))
    return connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b"))).withColumnRenamed("root", "family")


def drop_recurring_lines(
    df: DataFrame, text: str = "text", min_docs: int = 5, min_tokens: int = 4, min_constant: float = 0.6
) -> DataFrame:
    """``df`` without the lines of recurring templates, and with ``dropped_lines`` (int).

    A template recurs if ``min_docs`` different texts hold it, or two if it has
    ``LONG`` tokens or more; exact and near copies of a text count once, so that
    copies stay whole and are left to document deduplication. A text of nothing but recurring lines becomes empty.
    A null text stays null, an empty one empty.

    Only hashes of lines are shuffled to find the templates. What is found goes to
    the texts; only if more than ``SENT`` texts lose lines are the texts shuffled,
    once, to join each with its own.
    """
    key = F.unhex(F.md5(F.coalesce(quoted(text), F.lit("")).cast("binary")))
    texts = df.select(key.alias("doc"), quoted(text).alias("text"))
    node = F.xxhash64("doc")
    enough = F.col("count") >= F.when(F.col("long"), 2).otherwise(min_docs)
    counted = lambda rows, column: rows.select(column, "long", "family").distinct().groupBy(column, "long").count().where(enough)
    lines = _leaves(texts, min_tokens)
    leaves, few = _sent(_shared_leaves(lines, node, min_docs))
    # Lines that are shuffled go as hashes; otherwise only those of shared leaves are cut into blocks.
    held = _blocks(lines.join(leaves, "leaf")) if few else _blocks(lines).join(leaves, "leaf")
    families, _ = _sent(_copies(texts))
    held = held.dropDuplicates(["doc", "at"]).withColumn("node", node).join(families, "node", "left")
    found = held_twice(held.withColumn("family", F.coalesce("family", "node")).drop("node"))
    leaves, _ = _sent(_shared_leaves(found, F.col("family"), min_docs))
    each = found.join(leaves, "leaf").select("doc", "family", "at", "long", F.size("blocks").alias("total"), F.explode("blocks").alias("block"))
    constant = (
        each.join(counted(each, "block").drop("long"), "block")
        .groupBy("doc", "family", "at", "long", "total")
        .agg(F.sort_array(F.collect_list(F.struct("count", "block")), asc=False).alias("blocks"))
        .withColumn("least", F.ceil(min_constant * F.col("total")).cast("int"))
        .where(F.size("blocks") >= F.col("least"))
    )
    # A common name or amount is still a field: far fewer documents hold it than the blocks around it.
    common = F.filter("blocks", lambda b: 2 * b["count"] >= F.get("blocks", F.col("least") - 1)["count"])
    templates = F.transform(F.sequence("least", F.size("common")), lambda n: F.xxhash64(F.slice("common.block", 1, n)))
    lines = held_twice(constant.withColumn("common", common).select("doc", "family", "at", "long", templates.alias("templates")))
    # A line holds its own template, the last one, and the more general ones before it.
    holders = lines.select("family", "long", F.explode("templates").alias("template"))
    shared = counted(holders, "template").select("template")
    recurring = lines.withColumn("template", F.element_at("templates", -1)).join(shared, "template", "left_semi")
    at, doc = WORK + "at", WORK + "doc"
    drops, _ = _sent(recurring.groupBy(F.col("doc").alias(doc)).agg(F.collect_list("at").alias(at)))
    joined = without(df, "dropped_lines").withColumn(doc, key).join(drops, doc, "left")
    drop = F.col(at).isNotNull()
    kept = lambda pieces: F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.col(at))
    pieces = F.transform(F.array(F.split(quoted(text), "\n")), lambda pieces: F.transform(kept(pieces), lambda i: F.get(pieces, i)))
    rest = F.array_join(F.get(pieces, F.lit(0)), "\n")
    columns = [F.when(drop, rest).otherwise(quoted(c)).alias(c) if c == text else quoted(c) for c in joined.columns if c not in (at, doc)]
    return joined.select(*columns, F.when(drop, F.size(at)).otherwise(0).alias("dropped_lines"))
