"""WARC archives of web pages, and a fixity audit of their replicas.

Every record has a hash. Ranges of ``RANGE`` bytes of a file have the hash of
the records that begin in them, in order of offset, and ``FAN`` neighbouring
ranges that of their hashes, up to one root per file. Replicas agree wherever
these hashes do, so only differing branches are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.common import stored

#: Bytes of a file that a lowest range covers, and ranges that the next level joins.
RANGE, FAN = 1 << 16, 16
#: Bytes of one archive file, on average.
FILE_BYTES = 1 << 26


def _record(url: Column, html: Column) -> Column:
    """A WARC 1.1 resource record. Line breaks in a URL would end its header, so they become %0D and %0A."""
    body = F.coalesce(html, F.lit(""))
    address = F.replace(F.replace(F.coalesce(url, F.lit("about:blank")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = F.regexp_replace(F.substring(F.sha2(F.concat(address, F.lit("\n"), body), 256), 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), name, F.lit(">\r\nWARC-Target-URI: "), address,
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n")).cast("binary")


def archive(pages: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """(page_id, file, offset, record): each page as a WARC record with its place in a file.

    Null pages become records with an empty body, null URLs ``about:blank``.
    Pages are spread evenly over as many files as their size asks for.
    """
    rows = pages.select("page_id", _record(F.col("url"), F.col("html")).alias("record")).withColumn("_bytes", F.octet_length("record"))
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    own = F.xxhash64("page_id", "record")
    rows = rows.withColumn("file", F.pmod(own, F.lit(max(1, -(-total // file_bytes)))).cast("int"))
    end = F.sum("_bytes").over(Window.partitionBy("file").orderBy("page_id", own).rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("page_id", "file", (end - F.col("_bytes")).alias("offset"), "record")


def _levels(records: DataFrame, levels: int) -> list[DataFrame]:
    """The records' hashes, then those of the ranges above, level by level; all with ``file``, ``at`` and ``hash``."""
    found = [stored(records.select("file", F.col("offset").alias("at"), F.coalesce(F.octet_length("record"), F.lit(0)).alias("bytes"),
                                   F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash")), "record_hashes")]
    for level in range(levels):
        wide = RANGE if not level else FAN
        parts = F.array_sort(F.collect_list(F.struct("at", "hash")))
        text = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["at"], p["hash"])), ",")
        found.append(stored(found[-1].groupBy("file", F.floor(F.col("at") / wide).alias("at")).agg(F.sha2(text, 256).alias("hash")), "range_hashes"))
    return found


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """(file, offset, bytes, damage): the records in which two replicas differ.

    Both have ``file``, ``offset`` and ``record``. ``damage`` is ``changed``,
    or ``missing`` or ``added`` for a record that only the first or only the other
    replica has. Files that only one has are found as well. Equal replicas
    give no rows. A null record counts as one that is different from an empty one.
    """
    last = one.select("offset").unionByName(other.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while RANGE * FAN ** (levels - 1) <= last:
        levels += 1
    trees, suspects = (_levels(one, levels), _levels(other, levels)), None
    for level in range(levels, -1, -1):
        left, right = (tree[level] for tree in trees)
        if suspects is not None:
            wide = FAN if level else RANGE
            kept = suspects.withColumnRenamed("at", "above")
            left, right = (side.withColumn("above", F.floor(F.col("at") / wide)).join(kept, ["file", "above"], "left_semi")
                           for side in (left, right))
        both = left.alias("a").join(right.alias("b"), ["file", "at"], "full_outer").where("not a.hash <=> b.hash")
        if level:
            suspects = stored(both.select("file", "at"), "differing_ranges")
    damage = F.when(F.col("b.bytes").isNull(), "missing").when(F.col("a.bytes").isNull(), "added").otherwise("changed")
    return both.select("file", F.col("at").alias("offset"), F.coalesce("a.bytes", "b.bytes").alias("bytes"), damage.alias("damage"))
