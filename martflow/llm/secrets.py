"""Finding credentials in text, and the parts that belong together.

Some strings give themselves away: a value assigned to `password`, an access key
id, a long run of hexadecimal digits.  Others are harmless alone: a login name, an
address, a mixed string of letters and digits.  These weak candidates are reported
only where a complementary part stands nearby: a secret beside a login or an
endpoint, and the other way round.  Everything here is DataFrame operations, so no
text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.tables import store


class Kind(NamedTuple):
    """pattern finds candidates; keep says which of them count; secret: a secret, or else what it opens."""

    name: str
    pattern: str
    keep: Callable[[Column], Column]
    secret: bool
    weak: bool


def _any(found: Column) -> Column:
    return F.lit(True)


def _mixed(found: Column) -> Column:
    return found.rlike("[a-z]") & found.rlike("[A-Z]") & found.rlike("[0-9]")


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ASSIGNED, lambda found: F.length(F.regexp_extract(found, ASSIGNED, 2)) >= 6, True, False),
    Kind("access", r"AKIA[A-Z0-9]{16,}", _any, False, False),
    Kind("hex", r"[0-9a-f]{24,}", _any, True, False),
    Kind("mixed", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", _mixed, True, True),
    Kind("login", r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+)++", _any, False, True),
    Kind("endpoint", r"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s\"'<>]{4,}", _any, False, True),
)
BASE = [kind.name for kind in KINDS if not kind.weak]
MASK = "[secret]"


def _in_turn(kind: Kind) -> Column:
    return F.transform(
        kind.name,
        lambda found, i: F.struct(
            i.alias("nth"), F.lit(kind.name).alias("kind"), found.alias("found"), F.col(f"{kind.name}_between")[i].alias("since")
        ),
    )


def find_parts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All candidates of every text: `row`, key, kind, start, end (code points, end exclusive).

    Every text has one row without kind besides, so texts without candidates stay.
    `row` tells apart rows that share a key.  A null text counts as empty.
    """
    # For each kind, the matches in turn, and the lengths of the texts between them.
    matched = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).select("*", *[F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)).alias(kind.name) for kind in KINDS])
    between = [
        F.when(F.size(kind.name) > 0, F.transform(F.split("text", kind.pattern, -1), F.length)).alias(f"{kind.name}_between")
        for kind in KINDS
    ]
    found = store(matched.select("row", "key", *[kind.name for kind in KINDS], *between), "secret_candidates")
    in_turn = Window.partitionBy("row", "kind").orderBy("nth")
    parts = (
        found.select("row", "key", F.explode(F.concat(*map(_in_turn, KINDS))).alias("part")).select("row", "key", "part.*")
        .withColumn("end", F.sum(F.col("since") + F.length("found")).over(in_turn))
        .withColumn("start", F.col("end") - F.length("found"))
    )
    keep = F.lit(False)
    for kind in KINDS:
        keep |= (F.col("kind") == kind.name) & kind.keep(F.col("found"))
    none = found.select("row", "key", *[F.lit(None).cast(t).alias(c) for c, t in (("kind", "string"), ("start", "long"), ("end", "long"))])
    return store(parts.where(keep).select(none.columns).unionByName(none), "secret_parts")


def link_parts(parts: DataFrame, scope: int = 200) -> DataFrame:
    """The weak candidates that have a complementary part at most `scope` code points away.

    The texts are cut into blocks as long as the scope.  Of each block and side only
    the first start and the last end matter, so a candidate meets three rows, not all
    parts nearby.  A candidate inside an assigned value adds nothing and is left out.
    """
    secret = F.col("kind").isin([kind.name for kind in KINDS if kind.secret])
    weak = F.col("kind").isin([kind.name for kind in KINDS if kind.weak])
    block = lambda place: F.floor(place / F.lit(scope))
    real = parts.where("kind is not null").withColumn("secret", secret)
    order = Window.partitionBy("row").orderBy("start", F.col("end").desc())
    covered = F.max(F.when(F.col("kind").isin(BASE), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    real = real.withColumn("covered", F.coalesce(covered, F.lit(0)) >= F.col("end")).where(~(weak & F.col("covered")))
    near = (
        real.withColumn("block", F.explode(F.sequence(block(F.col("start")), block(F.col("end")))))
        .groupBy("row", (~F.col("secret")).alias("secret"), "block")
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    candidates = real.where(weak).withColumn("block", F.explode(F.sequence(block(F.col("start")) - 1, block(F.col("end")) + 1)))
    in_scope = (F.col("first") - F.col("end") <= scope) & (F.col("start") - F.col("last") <= scope)
    return candidates.join(near, ["row", "secret", "block"]).where(in_scope).select(parts.columns).distinct()


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """One row per document: key, `spans` (start, nth, end, kind; by start, then kind as listed).

    Holds all strong finds and the linked weak ones.  Documents without finds have an
    empty list; repeated rows stay repeated.
    """
    parts = find_parts(docs, key, text)
    strong = parts.where(F.col("kind").isNull() | F.col("kind").isin(BASE))
    nth = F.array_position(F.array(*[F.lit(kind.name) for kind in KINDS]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", nth.alias("nth"), "end", "kind"))
    return (
        strong.unionByName(link_parts(parts, scope)).groupBy("row", "key")
        .agg(F.array_sort(F.collect_list(span)).alias("spans"))
        .select(F.col("key").alias(key), "spans")
    )


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, key: str = "doc_id", scope: int = 200) -> DataFrame:
    """The same documents with every find replaced by `[secret]`; `n_chars` follows, where there is one.

    Keys may be null or repeated: finds meet the texts that they were made in.
    Overlapping finds become one mask.
    """
    # Equal texts have equal finds; the key only keeps copies of one text apart, so they aren't one task's work.
    own = F.concat_ws(":", F.sha2("text", 256), F.col(key).cast("string"))
    keyed = docs.withColumn("_own", own)
    found = scan_secrets(keyed, "_own", "text", scope).where(F.size("spans") > 0).dropDuplicates(["_own"])
    found = found.withColumnRenamed("spans", "_spans")
    # What stands before each find, and where the finds so far end.
    begin = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("kept"))
    rebuilt = F.reduce(
        "_spans", begin,
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            F.when(s["start"] < done["end"], done["kept"])
            .otherwise(F.concat(done["kept"], F.col("text").substr((done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int")), F.lit(MASK)))
            .alias("kept"),
        ),
        lambda done: F.concat(done["kept"], F.col("text").substr((done["end"] + 1).cast("int"), F.length("text"))),
    )
    out = keyed.join(found, "_own", "left").withColumn("text", F.when(F.col("_spans").isNotNull(), rebuilt).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
