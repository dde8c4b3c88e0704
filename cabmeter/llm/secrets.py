"""Secrets in texts: patterns that stand on their own, and weaker parts that only count beside what completes them.

An access identifier, a secret and an endpoint together open an account. A login name, a long random word or an address
of a service says little alone. Such a part is reported if a complementary one lies near it in the same passage: a secret
for an identifier or an endpoint, one of these for a secret. All parts of a text are joined along their positions in one
sweep, so a text with many parts costs no more than sorting them. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

#: Patterns whose matches are always reported, each with the group that must have the given length at least.
FIXED = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Runs shorter than asked for can't match later either, so the length is part of the pattern.
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Patterns of weaker parts. A key is a word of 40 random-looking characters.
WEAK = {
    "login": (r"""(?i)\b(?:user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", 0, 1),
    "key": (r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
    "endpoint": (r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", 0, 1),
}
#: A blank line ends a passage.
BREAK = {"break": (r"\n[\x20\t\r]*\n", 0, 1)}
KINDS = (*FIXED, *WEAK, *BREAK)
ROLES = {"identifier": ("access", "login"), "secret": ("assign", "hex", "key"), "endpoint": ("endpoint",)}
COMPLETED_BY = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}

PARTS = "array<struct<start: int, place: int, end: int>>"
#: Steps that are summed together.
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(steps: Column) -> Column:
    """The sum of each entry of an array and all before it, block by block, as a slice costs its whole array.

    ``steps`` is named more than once, so it should be a column or a bound value.
    """
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    first = lambda part, n: total(F.slice(part, F.lit(1), n))
    starts = F.sequence(F.lit(1), F.size(steps) + 1, F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: F.slice(steps, start, F.lit(BLOCK)))
    within = lambda part, before: F.transform(part, lambda _, i: before + first(part, i + 1))
    return bound(blocks, lambda parts: bound(F.transform(parts, total), lambda sums: F.flatten(
        F.transform(parts, lambda part, b: bound(first(sums, b), lambda before: within(part, before))))))


def parts_of(kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, kind and end of each match in ``text``: what lies between matches and the matches themselves give the places."""
    text, regex = F.col("text"), F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    values = F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length)
    sizes = F.transform(found, F.length)
    ends = bound(gaps, lambda gap: bound(F.transform(sizes, lambda n, i: n + F.get(gap, i)), running_totals))
    spans = F.arrays_zip(ends.alias("end"), sizes.alias("size"), values.alias("value"))
    long_enough = F.filter(spans, lambda span: span["value"] >= least)
    parts = F.transform(long_enough, lambda span: F.struct(
        (span["end"] - span["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("place"), span["end"].alias("end")))
    return F.when(text.rlike(pattern), parts.cast(PARTS)).otherwise(F.array().cast(PARTS))


def role_of(place: Column) -> Column:
    """What a part is good for; NULL for a break."""
    role = F.lit(None).cast("string")
    for name, kinds in ROLES.items():
        role = F.when(place.isin([KINDS.index(kind) for kind in kinds]), F.lit(name)).otherwise(role)
    return role


def completed(texts: DataFrame, reach: int) -> DataFrame:
    """(digest, completed): the weak parts of each text of (digest, parts) that lie near a complementary part of their passage."""
    part = texts.select("digest", F.explode("parts").alias("part")).select("digest", "part.*").withColumn("role", role_of(F.col("place")))
    in_text = Window.partitionBy("digest").orderBy("start", "place", "end")
    is_fixed = F.col("place") < len(FIXED)
    part = part.withColumns({
        "passage": F.count_if(F.col("place") == KINDS.index("break")).over(in_text),
        "is_known": F.coalesce(F.max(F.when(is_fixed, F.col("end"))).over(in_text) > F.col("start"), F.lit(False))})
    # Frames that reach to the end of a window take quadratic time, so what follows is read as what precedes backwards.
    earlier = Window.partitionBy("digest", "passage").rowsBetween(Window.unboundedPreceding, -1)
    forwards, backwards = earlier.orderBy("start", "place", "end"), earlier.orderBy(F.desc("start"), F.desc("place"), F.desc("end"))
    near = {}
    for role in ROLES:
        of_role = F.col("role") == role
        gaps = (F.col("start") - F.max(F.when(of_role, F.col("end"))).over(forwards),
                F.min(F.when(of_role, F.col("start"))).over(backwards) - F.col("end"))
        near[role] = F.coalesce(F.least(*gaps) <= reach, F.lit(False))
    part = part.withColumns({f"near_{role}": is_near for role, is_near in near.items()})
    is_completed = F.lit(False)
    for role, others in COMPLETED_BY.items():
        for other in others:
            is_completed |= (F.col("role") == role) & F.col(f"near_{other}")
    return part.where(~is_fixed & ~F.col("is_known") & is_completed).groupBy("digest").agg(
        F.collect_list(F.struct("start", "place", "end")).alias("completed"))


def find_secrets(documents: DataFrame, reach: int = 300) -> DataFrame:
    """(doc_id, spans) for each row of (doc_id, text): spans (kind, start, end, fixed) by start, then kind.

    Places count code points, ends are exclusive, and ``fixed`` marks the patterns that stand on their own. A weaker part
    is reported if at most ``reach`` characters lie between it and a complementary one, no blank line among them, and it
    doesn't begin inside a fixed span. NULL and empty texts have no spans. Equal texts are judged once, repeated rows each
    come back.
    """
    text = F.coalesce("text", F.lit(""))
    read = documents.select("doc_id", text.alias("text"))
    found = read.select("doc_id", F.sha2("text", 256).alias("digest"), *[parts_of(kind, *pattern).alias(kind) for kind, pattern in (FIXED | WEAK | BREAK).items()])
    fixed, weak = F.concat(*FIXED), F.concat(*WEAK)
    can_link = (F.size(weak) > 0) & (F.size(fixed) + F.size(weak) > 1)
    found = stored(found.select(
        "doc_id", fixed.alias("fixed"), F.when(can_link, F.col("digest")).alias("digest"),
        F.when(can_link, F.concat(fixed, weak, F.col("break"))).alias("parts")), "secret-parts")
    linkable = found.where("digest IS NOT NULL")
    links = completed(linkable.groupBy("digest").agg(F.first("parts").alias("parts")), reach)
    linked = linkable.join(links, "digest", "left").select("doc_id", "fixed", F.coalesce("completed", F.array().cast(PARTS)).alias("completed"))
    every = linked.union(found.where("digest IS NULL").select("doc_id", "fixed", F.array().cast(PARTS)))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return every.select("doc_id", F.transform(F.array_sort(F.concat("fixed", "completed")), lambda part: F.struct(
        names[part["place"]].alias("kind"), part["start"].alias("start"), part["end"].alias("end"), (part["place"] < len(FIXED)).alias("fixed"))).alias("spans"))
