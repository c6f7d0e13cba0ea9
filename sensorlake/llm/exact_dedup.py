"""Exact deduplication by block naming.

A text is cut into blocks of a fixed number of bytes. Sorting brings equal
blocks together, and each distinct block gets an integer name. Adjacent
names are then paired and the pairs named in the same way, which halves a
text's names at each level, until one name is left. Two texts end with the
same name at the same level exactly when they are equal: names stand for
contents, never for hashes of them.

Equal blocks may make up a large share of all blocks. They are gathered per
input partition first, so naming handles one row per distinct block and
partition however many copies there are. The rows that hold a block stay with
their partition's row and meet its name there, never all in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import saved

BLOCK_BYTES = 1024
NO_PARTNER = -1


def without_spaces(text: Column) -> Column:
    """The text without blanks, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Give rows with equal ``keys`` the same integer, and others different ones.

    The integer is the row number of one row that holds the keys. ``rows``
    must come from files, so that a repeated task numbers them alike.
    """
    members = F.collect_list(F.struct("doc_id", "text_key", "names_left", "position"))
    gathered = saved(
        rows.withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
        .groupBy(*keys, "part")
        .agg(F.min("row").alias("row"), members.alias("members")),
        "dedup-gathered",
    )
    names = gathered.select("row", F.min("row").over(Window.partitionBy(*keys)).alias("name"))
    named = gathered.select("row", "members").join(names, "row")
    return named.select(F.explode("members").alias("member"), "name").select("member.*", "name")


def text_identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The identity (level, name) of each text of ``texts`` (doc_id, text_key, content).

    ``text_key`` tells apart rows that share a doc_id.
    """
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("content") / block_bytes)).cast("int")
    block = lambda i: F.substring(F.col("content"), i * block_bytes + 1, F.lit(block_bytes))
    blocks = texts.select(
        "doc_id",
        "text_key",
        count.alias("names_left"),
        F.posexplode(F.transform(F.sequence(F.lit(0), count - 1), block)).alias("position", "block"),
    )
    named = saved(_named(blocks, ["block"]), "dedup-blocks")
    most = named.agg(F.max("names_left")).first()[0] or 1
    levels = [named]
    while most > 1:
        name_at = lambda side: F.max(F.when(F.col("position") % 2 == side, F.col("name")))
        pairs = (
            named.where("names_left > 1")
            .groupBy("doc_id", "text_key", F.floor(F.col("position") / 2).cast("int").alias("pair"))
            .agg(
                F.ceil(F.max("names_left") / 2).cast("int").alias("names_left"),
                name_at(0).alias("left"),
                F.coalesce(name_at(1), F.lit(NO_PARTNER)).alias("right"),
            )
            .withColumnRenamed("pair", "position")
        )
        named = saved(_named(saved(pairs, "dedup-pairs"), ["left", "right"]), "dedup-names")
        levels.append(named)
        most = -(-most // 2)
    done = [
        level.where("names_left = 1").select("doc_id", "text_key", F.lit(i).alias("level"), "name")
        for i, level in enumerate(levels)
    ]
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionAll(more)
    return identities.distinct()


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same without white space. Of equal
    texts the row with the longest original text stays, then the smallest
    doc_id. A NULL text counts as empty, and empty texts are equal. Rows
    repeated under one doc_id each give a row and count towards the group.
    Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").withColumn("content", without_spaces(F.col("text")))
    facts = saved(
        texts.select(
            "doc_id", "text_key", F.length(F.coalesce("text", F.lit(""))).alias("chars"), F.sha2("content", 256).alias("text_sha256")
        ),
        "dedup-facts",
    )
    blocks_of = texts.select("doc_id", "text_key", F.col("content").cast("binary").alias("content"))
    same_row = [facts[c].eqNullSafe(F.col(f"i.{c}")) for c in ("doc_id", "text_key")]
    placed = saved(
        facts.join(text_identities(blocks_of, block_bytes).alias("i"), same_row[0] & same_row[1])
        .select(facts["doc_id"], "chars", "text_sha256", "level", "name"),
        "dedup-placed",
    )
    first = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id")))
    groups = saved(
        placed.groupBy("level", "name").agg(first["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "dedup-groups"
    )
    return placed.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
