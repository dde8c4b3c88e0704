"""Groups of documents whose sets of word n-grams are alike: an exact Jaccard join with prefix trees.

1. N-grams have one order for all documents: a part of them, picked by hash, by how many documents hold them, rarest
   first; then the others. Two similar sets must share one of their first few n-grams, and one that a single document
   holds can't be it; most documents have nothing left to look for.
2. Documents with equal sets are joined first, so thousands of copies are one set from then on.
3. Sets that are connected through shared first n-grams form a cluster. A prefix tree joins each cluster.
4. A large cluster is cut into parts. Each part meets the first one, which connects most of a group of near copies. Then
   only sets outside the largest group still have to meet others: the whole cluster, or those that share a first n-gram.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.blocks import SIGNIFICANT, answered, count_keys, dealt_into_blocks, distinct_counts
from cabmeter.llm.components import components
from cabmeter.llm.storage import stored
from cabmeter.llm.text import mix, shingles
from cabmeter.llm.trie import linked_roots

PART_SETS = 256
#: A cluster whose sets take part in more comparisons than this, on average, is searched for smaller circles. The search
#: itself takes a row for each first n-gram of a set, often dozens.
MEETINGS_PER_SET = 16
#: Blocks of text for each range of n-grams that is counted by itself.
BLOCKS_PER_RANGE = 8
SHINGLED = "n_shingles long, node long, first_grams array<long>, grams binary"


def sets_of(column: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    ends, grams = shingles(column, size)
    return [distinct_counts(grams[a:b])[0] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def shingled(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, first_grams, grams): each document's set.

    ``node`` is a hash of the set. ``first_grams`` are those of the first n-grams that another document holds too;
    ``grams`` is the whole set, kept only with them.
    """
    blocks, n = dealt_into_blocks(documents.select("doc_id", "text"))
    # About twice the n-grams that are looked at, so that most texts of their own have enough that no other holds.
    counted_share = np.uint64(min(256, 26 + 256 * 3 * (100 - percent) // 200))
    is_counted = lambda grams: (grams >> np.uint64(8)) & np.uint64(0xFF) < counted_share

    def keys_of(sets: list[np.ndarray]) -> np.ndarray:
        grams = np.concatenate([np.zeros(0, np.uint64), *sets])
        return grams[is_counted(grams)] & SIGNIFICANT

    answers = count_keys(blocks.select("block", "text"), math.ceil(n / BLOCKS_PER_RANGE), lambda table: keys_of(sets_of(table["text"], size)), (((0,),),), "ngram-counts")

    def described(left: pa.Table, right: pa.Table) -> pa.Table:
        sets, counts = sets_of(left["text"], size), answered(right, 0)
        keys = distinct_counts(keys_of(sets))[0]
        nodes, first, grams = [], [], []
        for own in sets:
            nodes.append(int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))]))[0].view(np.int64)))
            counted = is_counted(own)
            held = np.full(len(own), np.iinfo(np.int64).max)
            held[counted] = counts[np.searchsorted(keys, own[counted] & SIGNIFICANT)]
            looked_at = len(own) - -(-percent * len(own) // 100) + 1
            sole = int((held == 1).sum())
            if len(own) and sole < looked_at:
                order = np.lexsort((own, held))[sole:looked_at]
                first.append(own[order].view(np.int64))
                grams.append(own.tobytes())
            else:
                first.append(None)
                grams.append(None)
        return pa.table({"doc_id": left["doc_id"], "n_shingles": pa.array([len(own) for own in sets], pa.int64()), "node": pa.array(nodes, pa.int64()),
                         "first_grams": pa.array(first, pa.list_(pa.int64())), "grams": pa.array(grams, pa.binary())})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return stored(
        blocks.groupBy("block").cogroup(answers.where("block >= 0").select("block", "range", "counts").groupBy("block"))
        .applyInArrow(described, f"doc_id {id_type}, {SHINGLED}"), "ngram-sets")


def tree_links(tasks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found by a prefix tree over the sets (node, grams, asks) of each task."""

    def joined(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_pylist()
        roots = linked_roots([np.frombuffer(x.as_py(), np.uint64) for x in table["grams"]], table["asks"].to_pylist(), percent)
        # All point to the smallest node of their group, so that groups of several tasks soon agree on one.
        least: dict[int, int] = {}
        for node, root in zip(nodes, roots, strict=True):
            least[root] = min(node, least.get(root, node))
        found = [(node, least[root]) for node, root in zip(nodes, roots, strict=True) if least[root] != node]
        return pa.table([pa.array(side, pa.int64()) for side in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 2, names=["a", "b"])

    # Joins before this deal by cluster alone, which would leave a large one to a single task.
    return tasks.repartition("cluster", "part", "other").groupBy("cluster", "part", "other").applyInArrow(joined, "a long, b long")


def links_in_clusters(members: DataFrame, sets: DataFrame, by_gram: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets; ``members`` are (node, cluster, sets), where ``sets`` is the size of the cluster.

    Similar sets share a row of ``by_gram`` (node, gram).

    Who meets whom is settled by node alone. The n-grams of (node, grams) join right before the trees that need them.
    """
    parts = F.ceil(F.col("sets") / PART_SETS).cast("int")
    placed = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node", F.lit(11)), F.col("parts")).cast("int"))
    nobody = F.lit(-1).alias("other")
    own_part = placed.where("parts = 1 or part > 0").select("cluster", "part", nobody, "node")
    with_first = placed.where("parts > 1 and part = 0").select("cluster", F.explode(F.sequence(F.lit(1), F.col("parts") - 1)).alias("part"), nobody, "node")
    links = stored(tree_links(own_part.union(with_first).withColumn("asks", F.lit(True)).join(sets, "node"), percent), "ngram-links")
    large = placed.where("parts > 1")
    if large.limit(1).count() == 0:
        return links
    groups = components(links, "ngram-first-groups")
    large = stored(large.join(groups, "node", "left").select("cluster", "node", F.coalesce("label", "node").alias("label")), "ngram-large-clusters")
    return links.union(stored(tree_links(still_to_meet(large, by_gram).join(sets, "node"), percent), "ngram-further-links"))


def unsettled(circles: DataFrame) -> DataFrame:
    """Circles of (cluster, circle, node, label) with several labels, and ``met``, the sets that their comparisons take."""
    outside = F.col("sets") - F.col("most")
    return (
        circles.groupBy("cluster", "circle", "label").count().groupBy("cluster", "circle")
        .agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.sum("count").alias("sets"), F.max("count").alias("most")).where("sets > most")
        .withColumn("parts", F.ceil(F.col("sets") / PART_SETS).cast("int")).withColumn("chunks", F.ceil(outside / PART_SETS).cast("int"))
        .withColumn("met", F.col("chunks") * F.col("sets") + F.col("parts") * outside))


def meetings(circles: DataFrame, chosen: DataFrame) -> DataFrame:
    """(cluster, part, other, node, asks): in each chosen circle, sets outside the largest label ask all sets."""
    placed = (
        circles.join(chosen.select("cluster", "circle", "largest", "parts", "chunks"), ["cluster", "circle"])
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(11)), F.col("parts")).cast("int")))
    columns = [F.col("circle").alias("cluster"), "part", "other", "node"]
    asking = (
        placed.where("label != largest").withColumn("other", F.pmod(F.xxhash64("node", F.lit(12)), F.col("chunks")).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*columns, F.lit(True).alias("asks")))
    asked = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(*columns, F.lit(False).alias("asks"))
    # A set that asks may also lie in the part that it asks.
    return asking.union(asked).groupBy("cluster", "part", "other", "node").agg(F.max("asks").alias("asks"))


def still_to_meet(members: DataFrame, by_gram: DataFrame) -> DataFrame:
    """(cluster, part, other, node, asks) for sets (cluster, node, label) that may be linked beyond their label.

    Sets outside the largest label of a circle ask all its sets. A circle is a whole cluster or, if that takes fewer
    comparisons, the sets that share one of their first n-grams: chance can chain any number of short texts to a cluster.
    """
    whole = members.select("cluster", F.col("cluster").alias("circle"), "node", "label")
    clusters = stored(unsettled(whole), "ngram-unsettled-clusters")
    crowded = clusters.where(F.col("met") > MEETINGS_PER_SET * F.col("sets"))
    if crowded.limit(1).count() == 0:
        return meetings(whole, clusters)
    sharing = stored(
        members.join(crowded.select("cluster"), "cluster").join(by_gram, "node").select("cluster", F.col("gram").alias("circle"), "node", "label"), "ngram-circles")
    circles = stored(unsettled(sharing), "ngram-unsettled-circles")
    in_circles = circles.groupBy("cluster").agg(F.sum("met").alias("in_circles"))
    cheaper = crowded.join(in_circles, "cluster", "left").where("coalesce(in_circles, 0) < met").select("cluster")
    return meetings(whole, clusters.join(cheaper, "cluster", "left_anti")).union(meetings(sharing, circles.join(cheaper, "cluster", "left_semi")))


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document of (doc_id, text).

    A set holds the distinct runs of ``size`` words, or all words if there are fewer. Two documents are linked if 100 *
    intersection >= ``percent`` * union; ``component_id`` is the smallest doc_id reachable by links. NULL texts and texts
    without words have an empty set and no links. Repeated rows each come back, linked like any copies.
    """
    sets = shingled(documents, size, percent)
    ids = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    grams = sets.where("grams is not null")
    distinct = stored(grams.groupBy("node").agg(
        F.first("first_grams").alias("first_grams"), F.first("grams").alias("grams"), F.first("n_shingles").alias("n")), "ngram-distinct-sets")
    # Sizes of similar sets lie in the same class or in two that follow each other.
    size_class = F.floor(F.log("n") / math.log(100 / percent) + 1e-9) if percent < 100 else F.col("n")
    classes = F.array(size_class, size_class + 1)
    by_gram = (distinct.select("node", classes.alias("classes"), F.explode("first_grams").alias("gram"))
               .select("node", F.explode(F.transform("classes", lambda c: F.xxhash64("gram", c))).alias("gram")))
    meeting = by_gram.groupBy("gram").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b != most")
    shared = by_gram.join(meeting, "gram").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    clusters = components(shared, "ngram-clusters").withColumnRenamed("label", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("sets"))
    members = stored(clusters.join(sizes, "cluster"), "ngram-members")
    groups = components(links_in_clusters(members, distinct.select("node", "grams"), by_gram, percent), "ngram-groups")
    least = ids.join(groups, "node").groupBy("label").agg(F.min("least").alias("component_id"))
    linked = groups.join(least, "label").select("node", "component_id")
    by_node = ids.join(linked, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    with_words = sets.where("n_shingles > 0").join(by_node, "node").select("doc_id", "n_shingles", "component_id")
    return with_words.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
