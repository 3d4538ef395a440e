"""Near-duplicate documents: an exact Jaccard join on word shingles with adaptive multi-match prefixes.

All shingles have one global order, frequent ones last. If two documents are
similar enough, prefixes of that order that are ``m - 1`` shingles longer than
the shortest sufficient one share at least ``m`` shingles. Each document picks
its own ``m`` by the estimated cost of the candidates it would raise; a pair
must then share as many prefix shingles as the smaller ``m`` of the two asks
for, before its whole shingle sets are compared.

Only groups of linked documents are wanted, so large groups are never expanded
into pairs: documents with equal shingle sets form one class; then every class
is compared with one pivot per shared shingle; only classes that are still in
different groups after that go through the pairwise join. Two classes that have
too little in common with the pivot of a frequent shingle can only be linked by
shingles that the pivot lacks, so they meet on those instead: many texts just
below the limit then cost no comparison with every member of a large group.

Defined cases: a document without words (or with NULL text) has no shingles and
no links; fewer words than the shingle length make one shingle; repeated rows
and equal texts are one class; shingles are compared by 64-bit hashes.

Whole shingle sets are larger than the texts that they come from, so compressed
texts are shuffled to be compared, and the sets are made where two texts meet.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfstat.llm.graph import connected_components
from shelfstat.llm.words import each_text, list_column, shingle_hashes
from shelfstat.sources.sinks import write_intermediate

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# At most this many of the most frequent shingles are ranked by frequency; all others are ranked by hash.
RANKED_SHINGLES = 1 << 18
# A shingle counts as frequent from this many documents on.
FREQUENT_FROM = 8
# Shingles gathered before their repetitions are counted: bounds the memory of a task.
COUNTED_AT_ONCE = 1_000_000
MAX_MATCHES = 8
# Cost of comparing two shingle sets, in rows of the prefix join.
COMPARISON_COST = 50
# Rows of a frequent shingle are spread over this many buckets.
HOT_BUCKETS = 32
# Up to this many document ids (16 bytes each) are broadcast to fetch their texts.
BROADCAST_IDS = 2_000_000

JOB = "near_duplicates"


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    texts = _texts(docs, id_col, text_col)
    groups = _document_groups(texts, words, percent).select("fingerprint", "component_id")
    return _with_sets(texts, words).select("id", "s.n", "s.fingerprint").join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("fingerprint").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs`` that remain when one document of each group of similar ones stays.

    The document with the smallest id (NULL comes last) stays, once even if its row is repeated;
    documents without words all stay. All columns are returned unchanged.
    """
    groups = _document_groups(_texts(docs, id_col, text_col), words, percent)
    first = groups.groupBy("component").agg(_first_document()).select("component", F.col("first.id").alias("of"), F.col("first.digest").alias("digest"))
    text = F.col(text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _digest(text.cast("binary")).alias("digest"))
    kept = rows.join(first, (rows["digest"] == first["digest"]) & rows["id"].eqNullSafe(first["of"])).select("row", "component")
    has_words = F.coalesce(text.cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.dropDuplicates(["component"]).select("row.*").union(docs.where(~has_words))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def _digest(text: Column) -> Column:
    """Tells texts apart that have the same id, without a look at their words."""
    return F.unhex(F.md5(text))


def _first_document() -> Column:
    """The smallest id (NULL comes last) and the digest of a text that has it."""
    return F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")).alias("first")


def _set_column(words: int):
    """UDF: size and 128-bit fingerprint of a text's shingle set (NULL for an empty set)."""

    @F.arrow_udf("struct<n: int, fingerprint: binary>")
    def profile(texts: pa.Array) -> pa.Array:
        sets = [shingle_hashes(text, words) for text in each_text(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int32()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())],
            ["n", "fingerprint"],
        )

    return profile


def _with_sets(texts: DataFrame, words: int) -> DataFrame:
    return texts.select("id", _set_column(words)("text").alias("s"))


def frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles over all texts, sorted by hash, with their estimated document counts.

    Every task reports the shingles that repeat among the documents it counts at
    once, so one that is always far apart from its repetitions can be missed. The
    result only orders the prefixes: it changes the cost of the join, never its links.
    """

    def repeated(batches):
        def counted(gathered):
            values, counts = np.unique(np.concatenate(gathered), return_counts=True)
            again = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(values[again].view(np.int64)), pa.array(counts[again])], ["shingle", "n"])

        gathered, total = [], 0
        for batch in batches:
            for text in each_text(batch.column(0)):
                gathered.append(shingle_hashes(text, words))
                total += len(gathered[-1])
                if total > COUNTED_AT_ONCE:
                    yield counted(gathered)
                    gathered, total = [], 0
        if gathered:
            yield counted(gathered)

    counts = texts.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    level = F.floor(F.log2("n") * 8).alias("level")
    counts = write_intermediate(counts.where(F.col("n") >= FREQUENT_FROM).select("*", level), JOB, "frequent")
    lowest, total = None, 0
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > RANKED_SHINGLES:
            break
        lowest = row["level"]
    ranked = counts.where(F.col("level") >= F.lit(lowest)).select("shingle", "n").toArrow()
    shingles, n = ranked["shingle"].to_numpy().view(np.uint64), ranked["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def choose_prefix(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int, int, int]:
    """The prefix of a sorted shingle set, the matches it asks for, how many of its shingles are not frequent,
    and the frequency of its last shingle."""
    frequency = np.ones(len(shingles), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        found = frequent[at] == shingles
        frequency[found] = counts[at[found]]
    order = np.argsort(frequency, kind="stable")
    frequency = frequency[order]
    overlap = -(-percent * len(shingles) // 100)
    shortest = len(shingles) - overlap + 1
    matches = np.arange(1, min(MAX_MATCHES, overlap) + 1)
    ends = shortest + matches - 1
    rows = np.cumsum(frequency)[ends - 1]
    cost = rows + COMPARISON_COST * (rows - ends) / matches
    best = int(np.argmin(cost))
    return shingles[order[: ends[best]]], int(matches[best]), int(np.count_nonzero(frequency[: ends[best]] == 1)), int(frequency[ends[best] - 1])


def _document_groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per distinct shingle set: fingerprint, node, id (smallest), digest (of its text), component and component_id."""
    classes = _shingle_classes(texts, words, percent)
    shared = _shared_prefixes(classes)
    compared = _compared(texts, classes, _pivot_pairs(shared, percent), words)
    groups = connected_components(_similar(compared, percent), JOB)
    more = _similar(_compared(texts, classes, _remaining_pairs(classes, shared, compared, groups, percent), words), percent)
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.union(more), JOB)
    labelled = classes.select("fingerprint", "node", "id", "digest").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return write_intermediate(labelled.join(smallest, "component"), JOB, "groups")


def _shingle_classes(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per distinct shingle set, with a compact number (node) and its prefix."""
    ranked = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, words))

    @F.arrow_udf("struct<fingerprint: binary, n: int, matches: int, plain: int, last: bigint, prefix: array<bigint>>")
    def prefixes(column: pa.Array) -> pa.Array:
        rows, chosen = [], []
        for text in each_text(column):
            shingles = shingle_hashes(text, words)
            prefix, *numbers = choose_prefix(shingles, *ranked.value, percent) if len(shingles) else (shingles, 0, 0, 0)
            rows.append((xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None, len(shingles), *numbers))
            chosen.append(prefix.view(np.int64))
        fingerprints, *numbers, last = zip(*rows, strict=True) if rows else ((),) * 5
        return pa.StructArray.from_arrays(
            [pa.array(fingerprints, pa.binary()), *(pa.array(x, pa.int32()) for x in numbers), pa.array(last, pa.int64()), list_column(chosen, pa.int64())],
            ["fingerprint", "n", "matches", "plain", "last", "prefix"],
        )

    # Spark would run a deterministic UDF once more for the filter on its result, in a second Python process.
    sets = texts.select("id", _digest(F.col("text")).alias("digest"), prefixes.asNondeterministic()("text").alias("p"))
    sets = sets.select("id", "digest", "p.*").where("fingerprint IS NOT NULL")
    same = [F.first(c).alias(c) for c in ("n", "matches", "plain", "last", "prefix")]
    classes = sets.groupBy("fingerprint").agg(_first_document(), (-F.count("*")).alias("rank"), *same).select("*", "first.id", "first.digest").drop("first")
    return write_intermediate(classes.withColumn("node", F.monotonically_increasing_id()), JOB, "classes")


def _shared_prefixes(classes: DataFrame) -> DataFrame:
    """Prefix rows whose shingle is in another prefix too, each with a pivot: the most copied class of its bucket.

    A text that was copied most is the likeliest centre of its near copies. ``least`` is the fewest matches with which the shingle belongs to the
    prefix. Frequent shingles are spread over several buckets.
    """
    rows = classes.select("rank", "node", "n", "matches", "plain", F.size("prefix").alias("length"), F.posexplode("prefix").alias("at", "shingle"))
    rows = rows.select(
        "shingle", F.when(F.col("at") >= F.col("plain"), F.col("node") % HOT_BUCKETS).otherwise(-1).cast("int").alias("bucket"),
        F.struct("rank", "node", "n", "matches", F.greatest(F.lit(1), F.col("at") - F.col("length") + F.col("matches") + 1).alias("least")).alias("m"),
    ).repartition("shingle", "bucket")
    pivots = rows.groupBy("shingle", "bucket").agg(F.count("*").alias("members"), F.min("m").alias("pivot"))
    shared = rows.join(pivots, ["shingle", "bucket"]).where("members > 1 OR bucket >= 0")
    return write_intermediate(shared.select("shingle", "bucket", "m.*", F.struct("pivot.rank", "pivot.node", "pivot.n").alias("pivot")), JOB, "shared")


def _close_sizes(a: str, b: str, percent: int) -> str:
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _pivot_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Every class with one pivot per shingle; the buckets of a frequent shingle share the best of their pivots.

    ``frequent``: one of the shingles that the pair shares is frequent.
    """
    members = shared.select("shingle", "bucket", F.struct("rank", "node", "n").alias("x"), "pivot")
    hot = members.where("bucket >= 0")
    best = hot.groupBy("shingle").agg(F.min("pivot").alias("y"))
    pairs = members.where("bucket < 0").select("x", F.col("pivot").alias("y"), F.lit(False).alias("frequent"))
    pairs = pairs.union(hot.join(best, "shingle").select("x", "y", F.lit(True)))
    pairs = pairs.where(f"x.node != y.node AND {_close_sizes('x.n', 'y.n', percent)}")
    return pairs.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.max("frequent").alias("frequent"))


def _remaining_pairs(classes: DataFrame, shared: DataFrame, compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs between classes that are still in different groups, by the multi-match condition.

    Of two classes in different groups, one at least is outside the group of
    the shingle's most copied class, its pivot, so only those classes are
    joined with all. Pairs that cannot be linked by what they share with the
    pivot of a frequent shingle are left to ``_pairs_beyond_pivots``.
    """
    rows = shared.drop("pivot").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    homes = rows.groupBy("shingle").agg(F.min(F.struct("rank", "node", "component")).alias("first"), F.min("component").alias("low"), F.max("component").alias("high"))
    homes = homes.where("low < high").select("shingle", F.col("first.component").alias("home"), F.col("first.node").alias("centre"))
    # Where the prefix of x ends first, all that x shares with y lies among its shingles found here and those after its prefix.
    reach = F.count("*").over(Window.partitionBy("node")) + F.ceil(F.col("n") * percent / 100) - F.col("matches")
    ends = classes.select("node", F.struct("last", F.element_at("prefix", -1).bitwiseXOR(F.lit(-(2**63)))).alias("end"))
    beyond = compared.where("beyond IS NOT NULL").select(F.col("a").alias("node"), F.col("b").alias("centre"), "common", "beyond")
    mixed = rows.join(homes, "shingle").withColumn("reach", reach).join(ends, "node").join(beyond.drop("beyond"), ["node", "centre"], "left")
    with_centre = F.expr("CASE WHEN bucket >= 0 THEN if(node = centre, n, common) END")
    mixed = write_intermediate(mixed.withColumn("common", with_centre).drop("bucket"), JOB, "mixed")
    pairs = mixed.where("component != home").alias("x").join(mixed.alias("y"), F.expr(
        "x.shingle = y.shingle AND x.component != y.component AND (y.component = y.home OR x.node < y.node)"
        f" AND greatest(x.least, y.least) <= least(x.matches, y.matches) AND {_close_sizes('x.n', 'y.n', percent)}"
        f" AND {100 + percent} * if(x.end <= y.end, x.reach, y.reach) >= {percent} * (x.n + y.n)"
        f" AND (x.common IS NULL OR y.common IS NULL OR {100 + percent} * least(x.common, y.common) >= {percent} * (x.n + y.n))"
    ))
    pairs = pairs.groupBy(F.expr("least(x.node, y.node)").alias("a"), F.expr("greatest(x.node, y.node)").alias("b")).agg(
        F.count("*").alias("found"), F.min(F.expr("least(x.matches, y.matches)")).alias("asked")
    ).where("found >= asked").select("a", "b")
    return pairs.union(_pairs_beyond_pivots(mixed, beyond, percent)).distinct()


def _pairs_beyond_pivots(mixed: DataFrame, beyond: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that need shingles which their common pivot lacks to be similar, and share enough of them.

    All that two classes share with each other and with the pivot is at most
    what each of them shares with it.
    """
    classes = mixed.where("common IS NOT NULL AND node != centre").select("node", "centre", "n", "component").distinct()
    rows = write_intermediate(classes.join(beyond, ["node", "centre"]).withColumn("shingle", F.explode("beyond")).drop("beyond"), JOB, "beyond")
    pairs = rows.alias("x").join(rows.alias("y"), F.expr(
        "x.centre = y.centre AND x.shingle = y.shingle AND x.component != y.component AND x.node < y.node"
        f" AND {_close_sizes('x.n', 'y.n', percent)} AND {100 + percent} * least(x.common, y.common) < {percent} * (x.n + y.n)"
    ))
    shared = pairs.groupBy("x.centre", F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(
        F.count("*").alias("found"), F.min(F.expr("least(x.common, y.common)")).alias("common"), F.min(F.expr("x.n + y.n")).alias("total"))
    return shared.where(f"{100 + percent} * (found + common) >= {percent} * total").select("a", "b")


def _similar(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(f"100 * common >= {percent} * (total - common)").select("a", "b")


def _compared(texts: DataFrame, classes: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """The pairs with the number of shingles that their whole sets have in common, and the sum of both sizes.

    ``beyond``: for pairs flagged as ``frequent``, the shingles of a that b lacks.
    """
    if "frequent" not in pairs.columns:
        pairs = pairs.withColumn("frequent", F.lit(False))
    pairs = write_intermediate(pairs, JOB, "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = write_intermediate(nodes.join(classes, "node").select("node", F.col("id").alias("of"), "digest"), JOB, "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    found = texts.withColumn("_digest", _digest(F.col("text"))).join(wanted, F.expr("_digest = digest AND id <=> of"))
    packed = found.select("node", _packed("text").alias("packed")).dropDuplicates(["node"])
    both = pairs.join(packed.select(F.col("node").alias("a"), F.col("packed").alias("x")), "a").join(
        packed.select(F.col("node").alias("b"), F.col("packed").alias("y")), "b")
    return write_intermediate(both.select("a", "b", _comparison(words)("x", "y", "frequent").alias("c")).select("a", "b", "c.*"), JOB, "compared")


@F.arrow_udf(BinaryType())
def _packed(column: pa.Array) -> pa.Array:
    return pa.array((zlib.compress(text, 1) for text in each_text(column)), pa.binary())


def _comparison(words: int):
    """UDF: what ``_compared`` tells about the packed texts x and y."""

    @F.arrow_udf("struct<common: int, total: int, beyond: array<bigint>>")
    def compare(x: pa.Array, y: pa.Array, frequent: pa.Array) -> pa.Array:
        common, total, beyond, last = [], [], [], None
        for one, other, listed in zip(each_text(x), each_text(y), frequent.to_pylist(), strict=True):
            if other != last:  # the pairs of a pivot follow each other
                last, theirs = other, shingle_hashes(zlib.decompress(other), words)
            mine = shingle_hashes(zlib.decompress(one), words)
            shared = theirs[np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)] == mine
            common.append(np.count_nonzero(shared))
            total.append(len(mine) + len(theirs))
            beyond.append(mine[~shared].view(np.int64) if listed else None)
        return pa.StructArray.from_arrays(
            [pa.array(common, pa.int32()), pa.array(total, pa.int32()), pa.array(beyond, pa.list_(pa.int64()))], ["common", "total", "beyond"])

    return compare
