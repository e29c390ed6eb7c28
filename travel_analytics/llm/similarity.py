"""N-gram Jaccard join: groups of documents whose sets of word shingles overlap.

A document's set is the hashes of its runs of five words.  Documents are linked
when their sets have a Jaccard similarity of at least 0.75.

1. Documents with equal sets are one representative from here on.
2. Each representative is posted under its smallest shingles.  Similar sets
   share most of them, so a representative can leave out its longest posting
   lists (passages that many documents share) and still meet each similar one in
   a short list.  Meeting documents make up families.
3. Passages that many documents share can chain unlike documents into a large
   family.  There the smallest shingles of all members are compared with each
   other, and only documents that share enough of them stay in one family.
4. A task searches a family exactly: for each document the short inverted lists
   are merged, the long ones are only probed (DivideSkip), and documents that
   reach the required overlap are linked.  A family too large for one task is cut
   into parts, each searched for some documents of the family, until one group is
   left or all documents outside the largest were compared with everything.

Shingles are told apart by 54-bit hashes.  With POSTED smallest shingles the
chance that two similar sets meet in no list is below 1e-12.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm import text as words_of
from travel_analytics.llm.components import components, joined
from travel_analytics.llm.storage import stored

SHINGLE_WORDS = 5

# Linked when 100 * intersection >= PERCENT * union.
PERCENT = 75

# Smallest shingles under which a document is posted.
POSTED = 48

# Of their smallest shingles, two similar sets share so many at least.  Two full lists of them
# that share no fewer have this similarity or more, in percent.
SHARED, SHARED_PERCENT = 13, 15

# Documents of a family that one task compares with each other.
PART_DOCUMENTS = 2000

# Documents of a large family whose smallest shingles one task compares with each other.
PART_SKETCHES = 8000

# Documents that every part of a large family is compared with at first.
PIVOTS = 64

_ROWS = 1023
_SHIFT = np.uint64(10)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin.

    A text of fewer words is one shingle; a text without words has none.
    At most _ROWS texts at once.
    """
    hashes, first = words_of.words(texts, words_of.NOT_WHITE_SPACE)
    count = np.diff(first)
    whole = words_of.windows(hashes, SHINGLE_WORDS)
    owner = words_of.owners(first)
    inside = owner[:len(whole)] == owner[len(owner) - len(whole):]
    keys, of = [whole[inside]], [owner[:len(whole)][inside]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(count == n)
        if len(short):
            total = np.full(len(short), n, np.uint64)
            for k in range(n):
                total = words_of.mix(total * np.uint64(31) + hashes[first[short] + k])
            keys.append(total)
            of.append(short)
    # One sort for all texts: the text's number stands in the upper bits.
    tagged = np.unique((np.concatenate(of).astype(np.uint64) << np.uint64(54))
                       | (np.concatenate(keys) >> _SHIFT))
    begins = np.searchsorted(tagged, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(54))
    return tagged & np.uint64((1 << 54) - 1), begins


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words_of.slices(batches):
        for k in range(0, part.num_rows, _ROWS):
            yield part.slice(k, _ROWS)


def profiles(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the set (x, y) and its smallest shingles."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small(batches):
            keys, begins = shingle_sets(part.column(1))
            prints = []
            for salt in (1, 2):
                total = np.zeros(len(keys) + 1, np.uint64)
                np.cumsum(words_of.mix(keys * np.uint64(2) + np.uint64(salt << 60)), out=total[1:])
                prints.append((total[begins[1:]] - total[begins[:-1]]).view(np.int64))
            size = np.diff(begins)
            posted = np.minimum(size, POSTED)
            ends = np.concatenate([[0], np.cumsum(posted)])
            at = np.repeat(begins[:-1] - ends[:-1], posted) + np.arange(ends[-1])
            smallest = pa.ListArray.from_arrays(ends.astype(np.int32), keys[at].view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(size), *map(pa.array, prints),
                                              smallest], ["doc_id", "n_shingles", "x", "y", "smallest"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, x long, y long, smallest array<long>")


def families(representatives: DataFrame) -> DataFrame:
    """doc_id, family and its number of members, for all that share a posting list they both keep.

    A list is never gathered: its first member stands for it, and the others are
    linked to that one.
    """
    posts = representatives.select("doc_id", "n_shingles", F.explode("smallest").alias("shingle"))
    lists = posts.groupBy("shingle").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    # All documents order the lists alike, by length.  Of the lists that two similar sets share,
    # the first has all others behind it, so neither leaves it out.
    needed = F.ceil(F.col("n_shingles") * PERCENT / 100)
    spare = (F.least(F.lit(SHARED), needed) - 1).cast("int")
    kept = stored(posts.join(lists, "shingle").groupBy("doc_id", "n_shingles")
                  .agg(F.sort_array(F.collect_list(F.struct("length", "shingle")), asc=False).alias("lists"))
                  .select("doc_id", F.explode(F.slice("lists.shingle", spare + 1, F.lit(POSTED))).alias("shingle")),
                  "kept-posts")
    heads = kept.groupBy("shingle").agg(F.min("doc_id").alias("head"))
    family = _sized(components(kept.join(heads, "shingle")
                               .select(F.col("doc_id").alias("a"), F.col("head").alias("b"))))
    large = family.where(F.col("members") > PART_DOCUMENTS)
    if large.isEmpty():
        return family
    sketches = stored(representatives.select("doc_id", F.col("smallest").alias("content")).join(large, "doc_id"),
                      "sketches")
    alike = _large_links(sketches, PART_SKETCHES, _sketch_sets, SHARED_PERCENT)
    return family.where(F.col("members") <= PART_DOCUMENTS).union(_sized(components(alike)))


def _sized(found: DataFrame) -> DataFrame:
    """doc_id, family and members, the size of the family."""
    found = stored(found, "families")
    return stored(found.join(found.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component")
                  .select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "members"), "members")


def search(keys: np.ndarray, begins: np.ndarray, queries: np.ndarray,
           percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, other) of sorted sets with a similarity of `percent`, by T-occurrence search.

    `keys` are the concatenated sets, `begins` where each begins.  A set with an
    overlap of T must occur T - L times in the lists that remain without the L
    longest.  Those are merged and counted; the few sets that reach the count are
    looked up in the long lists by binary search.
    """
    size, owner = np.diff(begins), words_of.owners(begins)
    by = np.argsort(keys, kind="stable")  # stable: every inverted list is sorted
    members = owner[by]
    distinct, head = np.unique(keys[by], return_index=True)
    head = np.append(head, len(keys))
    found_a, found_b = [], []
    for q in queries.tolist():
        n = int(size[q])
        if not n:
            continue
        lists = np.searchsorted(distinct, keys[begins[q]:begins[q + 1]])
        length = head[lists + 1] - head[lists]
        # The least overlap with any set that is not too small to be linked.
        least = -(-percent * n // 100)
        skipped = min(least - 1, int(least / (1 + 0.1 * np.log2(max(2, length.max())))))
        order = np.argsort(length, kind="stable")
        short, long = lists[order[:n - skipped]], lists[order[n - skipped:]]
        runs = length[order[:n - skipped]]
        at = np.repeat(head[short] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        count = np.bincount(members[at], minlength=len(size))
        hits = np.flatnonzero(count >= max(1, least - skipped))
        hits = hits[hits != q]
        # Sets whose sizes differ too much cannot be linked.
        hits = hits[(100 * size[hits] >= percent * n) & (100 * n >= percent * size[hits])]
        if not len(hits):
            continue
        overlap = count[hits]
        # Where even the long lists together cannot make up the overlap, none is probed.
        reach = 100 * (overlap + len(long)) >= percent * (n + size[hits] - overlap - len(long))
        hits, overlap = hits[reach], overlap[reach]
        for one in long.tolist():
            own = members[head[one]:head[one + 1]]
            place = np.minimum(np.searchsorted(own, hits), len(own) - 1)
            overlap += own[place] == hits
        linked = hits[100 * overlap >= percent * (n + size[hits] - overlap)]
        found_a.append(np.full(len(linked), q))
        found_b.append(linked)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _text_sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of any number of texts, and where each text's begin."""
    keys, begins, count = [], [np.zeros(1, np.int64)], 0
    for batch in _small(iter(pa.table({"text": texts}).to_batches())):
        own, at = shingle_sets(batch.column(0))
        keys.append(own)
        begins.append(at[1:] + count)
        count += len(own)
    return np.concatenate(keys), np.concatenate(begins)


def _sketch_sets(smallest: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest shingles of all documents, and where each document's begin."""
    size = pc.list_value_length(smallest).to_numpy()
    return pc.list_flatten(smallest).to_numpy(), np.concatenate([[0], np.cumsum(size, dtype=np.int64)])


def _linked(parts: DataFrame, sets: Callable = _text_sets, percent: int = PERCENT) -> DataFrame:
    """Search each part (columns part, doc_id, content, asked); a link from each document to its group."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        a, b = search(*sets(table["content"]),
                      np.flatnonzero(table["asked"].to_numpy(zero_copy_only=False)), percent)
        group = joined(len(ids), a, b)
        moved = group != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[group[moved]]})

    return parts.groupBy("part").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for each document.

    `documents` has doc_id (an integer) and text; other columns are ignored.  Null
    texts and texts without words have no shingles and no links.  Rows that repeat
    a doc_id keep a row each and are in one component.
    """
    all_profiles = stored(profiles(documents), "profiles")
    sets = ["x", "y", "n_shingles"]
    # Copies meet in an aggregate, one partial result a task; no group of them is gathered.
    representatives = stored(
        all_profiles.where("n_shingles > 0").groupBy(*sets)
        .agg(F.min_by("smallest", "doc_id").alias("smallest"), F.min("doc_id").alias("doc_id")), "representatives")
    members = stored(families(representatives), "family-members")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").alias("content")).join(members, "doc_id")
    links = _linked(texts.where(F.col("members") <= PART_DOCUMENTS)
                    .select(F.col("family").alias("part"), "doc_id", "content", F.lit(True).alias("asked")))
    large = texts.where(F.col("members") > PART_DOCUMENTS)
    if not members.where(F.col("members") > PART_DOCUMENTS).isEmpty():
        links = links.union(_large_links(stored(large, "large-families"), PART_DOCUMENTS, _text_sets, PERCENT))
    group = stored(components(links), "groups")
    sets_of = representatives.select(*sets, F.col("doc_id").alias("node")).join(
        group, "node", "left").select(*sets, F.coalesce("component", "node").alias("component_id"))
    return (all_profiles.join(sets_of, sets, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _large_links(members: DataFrame, size: int, sets: Callable, percent: int) -> DataFrame:
    """Links that connect the groups of families too large for one task, which compares `size` documents.

    `members` has doc_id, family, members and content, of which `sets` makes the sets to compare.
    First each part of a family is searched for its own documents and for the
    family's pivots.  Then all documents outside the family's largest group are
    compared with every part; any link still missing has one of them at an end.
    """
    half = max(1, size // 2)
    own = (members.withColumn("parts", F.ceil(F.col("members") / half).cast("int"))
           .withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))

    def compared(others: DataFrame, batches: DataFrame, ask_own: bool) -> DataFrame:
        """Each part with each batch of `others`, the documents that all parts are compared with."""
        copies = others.withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rows = (own.join(batches, "family")
                .withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
                .drop("batches").withColumn("asked", F.lit(ask_own))
                .unionByName(copies.withColumn("asked", F.lit(True))))
        return (rows.groupBy("family", "slot", "batch", "doc_id")
                .agg(F.first("content").alias("content"), F.max("asked").alias("asked"))
                .select(F.struct("family", "slot", "batch").alias("part"), "doc_id", "content", "asked"))

    pivots = (own.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("members")) < PIVOTS)
              .withColumn("batch", F.lit(0)))
    one = own.groupBy("family").agg(F.lit(1).alias("batches"))
    first = stored(_linked(compared(pivots, one, True), sets, percent), "first-links")
    groups = stored(members.select("doc_id", "family").join(
        components(first).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "family", F.coalesce("component", "doc_id").alias("component")), "first-groups")
    largest = (groups.groupBy("family", "component").count().groupBy("family")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    outside = stored(groups.join(largest, "family").where("component != largest")
                     .select("doc_id", "family"), "outside")
    if outside.isEmpty():
        return first
    batches = outside.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / half).cast("int").alias("batches"))
    rest = (own.join(outside.select("doc_id"), "doc_id").join(batches, "family")
            .withColumn("batch", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("batches")).cast("int"))
            .drop("batches"))
    return first.union(_linked(compared(rest, batches, False), sets, percent))
