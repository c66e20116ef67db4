"""Finding people who have several personnel files."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planilla.operators.grouping import linked_groups
from planilla.operators.numbering import ensure_checkpoint_dir

# Letters in which names may differ.
NAME_STEPS = 2

# Up to so many names under a key are compared each with each. A name has some
# hundred shortened forms, so looking those up only pays off beyond that.
FEW_NAMES = 300

# Capital Latin letters with accents, and the same letters without.
_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x1F00))
    if c.isupper() and len(parts := unicodedata.normalize("NFD", c)) > 1 and parts[0].isascii()
)
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def plain_name(*parts: Column) -> Column:
    """Names joined, in upper case and reduced to letters without accents; NULL if none is left.

    Accents typed as separate characters are dropped with everything else
    that is no letter.
    """
    joined = F.upper(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]))
    letters = F.regexp_replace(F.translate(joined, _ACCENTED, _PLAIN), r"[^\p{L}]", "")
    return F.when(letters != "", letters)


def plain_document(number: Column) -> Column:
    """A national id in upper case without dots and blanks; NULL if nothing is left."""
    text = F.regexp_replace(F.upper(number), r"[.\s]", "")
    return F.when(text != "", text)


def _shortened(names: Column) -> Column:
    """Every way to leave out one letter of any of the names."""
    def without(name: Column) -> Column:
        return F.when(F.length(name) > 0, F.transform(
            F.sequence(F.lit(1), F.length(name)),
            lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))),
        )).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.transform(names, without)))


def similar_names(files: DataFrame, key: str) -> DataFrame:
    """Links (``a``, ``b``) between files alike in ``key`` with names up to two steps apart.

    The names under a key are compared each with each while they are few. Where
    a placeholder date or number is shared by a large part of all files, each
    name is looked up by its shortened forms instead: two names are that close
    only if they become equal after leaving out two letters at most of each. So
    every close pair is found, and the work grows with the number of names.
    Files with equal names are linked through the smallest of them.
    """
    known = files.where(F.col(key).isNotNull() & F.col("name").isNotNull())
    firsts = known.groupBy(key, "name").agg(F.min("fichnro").alias("a"))
    copies = known.join(firsts, [key, "name"]).select("a", F.col("fichnro").alias("b"))
    # A key with a single name has no other name to compare.
    shared = firsts.groupBy(key).agg(F.count(F.lit(1)).alias("_names")).where("_names > 1")
    names = firsts.join(shared, key).select(
        F.xxhash64(key).alias("_key"), "_names", F.struct("a", "name").alias("file")
    )
    few = names.where(F.col("_names") <= FEW_NAMES).select("_key", "file")
    name = F.col("file.name")
    once = _shortened(F.array(name))
    many = names.where(F.col("_names") > FEW_NAMES).withColumn("_once", once).select(
        F.explode(F.array_union(F.array_union(F.array(name), F.col("_once")), _shortened(F.col("_once")))).alias("_form"),
        "_key", "file",
    ).select(F.xxhash64("_key", "_form").alias("_key"), "file")
    return copies.unionByName(_close_pairs(few)).unionByName(_close_pairs(many))


def _close_pairs(files: DataFrame) -> DataFrame:
    """Links between files under one ``_key`` with names up to two steps apart.

    The planner takes exploded rows for as few as the names they come from and
    would collect them for a broadcast; both sides are sorted instead.
    """
    left, right = files.toDF("_key", "x").hint("merge"), files.toDF("_key", "y")
    return (
        left.join(right, "_key")
        .where((F.col("x.a") < F.col("y.a")) & (F.levenshtein("x.name", "y.name", NAME_STEPS) >= 0))
        .select(F.col("x.a").alias("a"), F.col("y.a").alias("b"))
    )


def duplicate_person_files(ficha: DataFrame) -> DataFrame:
    """Files of people who have several: ``fichnro``, ``person`` (their smallest) and ``files``.

    Two files belong to one person if they agree in at least two of date of
    birth, national id and name; so do files linked only through others. Names
    agree if they are at most two letters apart. What is missing agrees with
    nothing.
    """
    ensure_checkpoint_dir(ficha.sparkSession)
    files = ficha.select(
        "fichnro", F.col("fecnac").alias("birth"), plain_document(F.col("nrodoc")).alias("document"),
        plain_name(F.col("terape"), F.col("terape2"), F.col("ternom")).alias("name"),
    ).checkpoint()
    same = files.where("birth IS NOT NULL AND document IS NOT NULL")
    firsts = same.groupBy("birth", "document").agg(F.min("fichnro").alias("a"))
    equal = same.join(firsts, ["birth", "document"]).select("a", F.col("fichnro").alias("b"))
    links = equal.unionByName(similar_names(files, "birth")).unionByName(similar_names(files, "document"))
    groups = linked_groups(links.where("a <> b").distinct())
    size = groups.groupBy("group").agg(F.count(F.lit(1)).alias("files"))
    return groups.join(size, "group").select(
        F.col("id").alias("fichnro"), F.col("group").alias("person"), "files"
    )
