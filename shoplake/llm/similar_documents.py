"""Join documents whose sets of word n-grams (shingles) are similar.

Documents with a Jaccard similarity of t share, in any common order of all
shingles, one of the first (1 - t) of their sets.  These leading shingles, the
rarest of each document, partition the documents into groups: a document
belongs to the group of its first shingle that another document leads with too.
A token-group matrix lists the groups that each shingle occurs in.  A document
visits the groups of its leading shingles; there, the overlap with the union of
the group's shingles bounds its similarity to every member, and only a group
that can hold a similar member is opened and compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bit_filter import BitFilter
from shoplake.llm.components import connected_components
from shoplake.llm.tables import by_bytes, stored, with_own_id

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
FOLD = bytes.maketrans(UPPER, LOWER)
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Shingles are ordered by how many of these numbers of documents they exceed.
COMMON = (1, 4, 32, 256)
#: Bytes of text whose shingles a task holds at once; they take about 70 times as many.
BATCH_BYTES = 1 << 20
BYTE_VALUES = np.random.default_rng(64).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class SliceHashes:
    """64-bit hashes of any slices of a byte string, from prefix sums."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        cls = SliceHashes
        if len(cls._powers) <= len(data):
            n = max(len(data) + 1, 1 << 20)
            for name, base in (("_powers", BASE), ("_inverses", pow(BASE, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        values = BYTE_VALUES[np.frombuffer(data, np.uint8)] * cls._powers[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._inverses[start] + (end - start).astype(np.uint64))


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """The set of each text's shingles as sorted 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer than ``words`` words has one shingle, one without words none."""
    lines = [b" ".join((t or "").encode().translate(FOLD).split()) for t in texts]
    data = b" ".join(lines)
    hashes = SliceHashes(data)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    out, at = [], 0
    for line in lines:
        if line:
            inner = spaces[np.searchsorted(spaces, at) : np.searchsorted(spaces, at + len(line))]
            starts = np.concatenate([[at], inner + 1])
            ends = np.concatenate([inner, [at + len(line)]])
            k = min(words, len(starts))
            out.append(np.unique(hashes(starts[: len(starts) - k + 1], ends[k - 1 :])))
        else:
            out.append(np.zeros(0, np.uint64))
        at += len(line) + 1
    return out


def leading(size: int, percent: int) -> int:
    """How many leading shingles a set shares one of with any similar set."""
    if not size:
        return 0
    return size - -(-percent * size // 100) + 1


def compare_group(
    ids: np.ndarray, sets: Sequence[np.ndarray], member: np.ndarray, percent: int, among_members: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the documents that visit a group with its members and, with
    ``among_members``, the members with each other.

    Returns for each document with a link the smallest id it is connected to
    here.  The bound: a visitor that has less than ``percent`` of its shingles
    in the union of the group's is similar to no member."""
    at = np.flatnonzero(member)
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate([sets[i] for i in at])
    owner = np.repeat(np.arange(len(at)), sizes[at])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in range(len(ids)) if among_members else np.flatnonzero(~member).tolist():
        own = sets[i]
        low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        held = high > low
        if 100 * held.sum() < percent * len(own):
            continue
        low, runs = low[held], (high - low)[held]
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        common = np.bincount(owner[rows], minlength=len(at))
        for j in at[100 * common >= percent * (len(own) + sizes[at] - common)].tolist():
            a, b = root(i), root(j)
            if a != b:
                a, b = (a, b) if ids[a] <= ids[b] else (b, a)
                parent[b] = a
    roots = np.array([root(i) for i in range(len(ids))], int)
    linked = roots != np.arange(len(ids))
    return ids[linked], ids[roots[linked]]


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    piece: int = 256,
    filter_bits: int = 1 << 27,
) -> DataFrame:
    """Returns id_col, n_shingles and component_id for every row.

    Documents link when their shingle sets have a Jaccard similarity of at
    least ``percent`` hundredths; component_id is the smallest id reachable by
    links.  NULL and empty texts have no shingles and link with nothing.  Ids
    are whole numbers; rows that repeat an id are one document with the links
    of all of them.  Groups are cut into pieces of about ``piece`` documents,
    and so are the visitors of each piece.
    ``filter_bits``, a power of two, bounds the memory that orders shingles; if
    it is small for a corpus, more documents are compared."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1, BATCH_BYTES):
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            # Two sums over the set, one of them of other hashes: its digest.
            sums = [(int(s.sum(dtype=np.uint64)), int(mixed(s ^ np.uint64(BASE)).sum(dtype=np.uint64))) for s in sets]
            digests = np.array(sums, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests[:, 0]), pa.array(digests[:, 1])],
                names=["id", "n", "high", "low"],
            )

    sizes = stored(rows.mapInArrow(describe, "id long, n long, high long, low long"), "shingle-sets")
    # Equal sets are one class, represented by its smallest id.
    classes = stored(
        sizes.filter("n > 0 and id is not null").groupBy("n", "high", "low").agg(F.min("id").alias("first")), "equal-sets"
    )
    # Shingles of several documents go last in the order, so that only documents
    # which consist of them lead with any.  Looking for them among the first of
    # each set by hash, twice as many as lead, is enough to find most.
    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 0, BATCH_BYTES):
            sets = shingle_sets(batch.column(0).to_pylist(), words)
            firsts = np.concatenate([s[: 2 * leading(len(s), percent)] for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(firsts.view(np.int64))], names=["token"])

    repeated = rows.select("text").mapInArrow(early, "token long").groupBy("token").agg(F.count("*").alias("n"))
    late = docs.sparkSession.sparkContext.broadcast(
        BitFilter.of(repeated.filter("n > 1").select("token"), filter_bits)
    )

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1, BATCH_BYTES):
            firsts = []
            for s in shingle_sets(batch.column(1).to_pylist(), words):
                last = late.value.holds(s)
                firsts.append(np.concatenate([s[~last], s[last]])[: leading(len(s), percent)])
            owner = np.repeat(np.arange(len(firsts)), [len(f) for f in firsts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(np.concatenate(firsts).view(np.int64))],
                names=["id", "token"],
            )

    leads = stored(
        rows.filter("id is not null").mapInArrow(lead, "id long, token long")
        .join(classes.select(F.col("first").alias("id")), "id", "left_semi"),
        "leading-shingles",
    )

    def shared_rows(leads: DataFrame, purpose: str) -> DataFrame:
        """The rows of ``leads`` whose shingle leads several documents."""
        shared = leads.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1").select("token")
        return stored(leads.join(stored(shared, "shared-shingles"), "token"), purpose)

    # Only documents that share a leading shingle can have a link.  Among them,
    # shingles are ordered anew, by how many documents have them, so that a
    # passage that many share leads only those that hold little else.
    candidates = shared_rows(leads, "candidates").select("id").distinct()

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1, BATCH_BYTES):
            found = [s.tobytes() for s in shingle_sets(batch.column(1).to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "set"])

    sets = stored(rows.join(candidates, "id", "left_semi").mapInArrow(sets_of, "id long, set binary"), "candidate-sets")

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 0, BATCH_BYTES):
            found = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(found), np.int64))], names=["token"])

    held_by = stored(
        sets.select("set").mapInArrow(tokens_of, "token long").groupBy("token").agg(F.count("*").alias("n")).filter("n > 1"),
        "shingle-counts",
    )
    common = docs.sparkSession.sparkContext.broadcast(
        [BitFilter.of(held_by.filter(F.col("n") > n).select("token"), filter_bits) for n in COMMON]
    )

    def lead_rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1, BATCH_BYTES):
            found = [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(1)]
            sizes_ = np.array([len(s) for s in found], np.int32)
            counts = np.array([leading(n, percent) for n in sizes_.tolist()], int)
            firsts = []
            for s, count in zip(found, counts.tolist(), strict=True):
                level = np.sum([f.holds(s) for f in common.value], axis=0)
                firsts.append(s[np.argsort(level, kind="stable")[:count]])
            owner = np.repeat(np.arange(len(found)), counts)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(np.concatenate(firsts).view(np.int64)),
                 pa.array(sizes_[owner]), pa.array((sizes_[owner] - place).astype(np.int32))],
                names=["id", "token", "n", "rest"],
            )

    matrix = shared_rows(
        stored(sets.mapInArrow(lead_rarest, "id long, token long, n int, rest int"), "rarest-shingles"), "shingle-documents"
    )
    groups = matrix.groupBy("id").agg(F.max(F.struct("rest", "token"))["token"].alias("group"))
    sizes_of = groups.groupBy("group").agg(F.ceil(F.count("*") / piece).cast("int").alias("pieces"))
    members = stored(
        groups.join(stored(sizes_of, "group-sizes"), "group")
        .select("id", "group", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int").alias("piece")),
        "groups",
    )

    def compare(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("set")]
        a, b = compare_group(
            table.column("id").to_numpy(), found, table.column("member").to_numpy(), percent,
            among_members=table.column("chunk")[0].as_py() == 0,
        )
        return pa.table({"a": a, "b": b})

    def open_groups(visits: DataFrame) -> DataFrame:
        """Links that the visits (id, group, piece) to groups find.

        Any number of documents may visit a piece.  They are dealt into chunks
        of about ``piece``, and each chunk meets all members of the piece; so
        the members connect what is linked to them in different chunks."""
        place, seat = ["group", "piece"], ["group", "piece", "chunk"]
        chunks = stored(
            visits.groupBy(*place).agg(F.ceil(F.count("*") / piece).cast("int").alias("chunks")), "group-chunks"
        )
        hosts = members.join(chunks, place).select(
            "id", *place, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(True).alias("member")
        )
        # The hash differs from the one that deals members into pieces.
        guests = visits.join(members, ["id", *place], "left_anti").join(chunks, place).select(
            "id", *place, F.pmod(F.xxhash64("id", "piece"), F.col("chunks")).cast("int").alias("chunk"),
            F.lit(False).alias("member"),
        )
        seats = stored(hosts.unionByName(guests), "group-seats")
        # A document that is alone has nothing to compare.
        shared = seats.groupBy(*seat).agg(F.count("*").alias("seats")).filter("seats > 1").select(*seat)
        seats = seats.join(shared, seat, "left_semi")
        return stored(seats.join(sets, "id").groupBy(*seat).applyInArrow(compare, "a long, b long"), "similar-documents")

    def visits(parts: DataFrame, one_piece: bool = False) -> DataFrame:
        """The pieces of groups that each document could have links in; with
        ``one_piece``, at most one for each of its shingles.

        ``parts`` has the members with the component that each is known to be
        in and its size.  Only other components are of interest, and of two
        components, the documents of the smaller one visit the larger.  The
        token-group matrix has a row per shingle and piece.  Two sets of sizes n
        and m that link have at least ``need`` shingles in common; so neither has
        fewer than that from their first common shingle on (``rest``)."""
        place = F.struct("size", "component")
        held = matrix.join(parts, "id").groupBy("token", "group", "piece").agg(
            F.max(place).alias("top"),
            F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("longest"),
        )
        if one_piece:
            row = F.struct("group", "piece", "top", "least", "most", "longest")
            held = held.groupBy("token").agg(F.min(row).alias("row")).select("token", "row.*")
        smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * percent / 100))
        need = F.ceil((F.col("n") + smallest) * percent / (100 + percent))
        return (
            matrix.join(parts.select("id", "component", "size"), "id").join(stored(held, "token-groups"), "token")
            .filter(F.lit(one_piece) | (F.col("top") > place))
            .filter((F.col("most") * 100 >= F.col("n") * percent) & (F.col("n") * 100 >= F.col("least") * percent))
            .filter((F.col("rest") >= need) & (F.col("longest") >= need))
            .select("id", "group", "piece").distinct()
        )

    # First, documents meet their own piece and one for each of their shingles,
    # however many lead with it.  That connects nearly all that is connected.
    alone = members.select("*", F.col("id").alias("component"), F.lit(1).cast("long").alias("size"))
    first = visits(alone, one_piece=True)
    near = open_groups(stored(members.unionByName(first).distinct(), "group-visits"))
    # Then they visit the pieces with members they are not yet connected to.
    known = connected_components(near).withColumnRenamed("node", "id")
    sizes_known = known.groupBy("component_id").agg(F.count("*").alias("size"))
    joined = members.join(known.join(sizes_known, "component_id"), "id", "left").select(
        "id", "group", "piece", F.coalesce("component_id", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size")
    )
    links = near.unionByName(open_groups(stored(visits(stored(joined, "group-components")), "group-visits")))
    parts = connected_components(links).select(F.col("node").alias("first"), "component_id")
    found = stored(
        classes.join(parts, "first", "left").withColumn("component_id", F.coalesce("component_id", "first")), "classes"
    )
    keys = ["n", "high", "low"]
    return (
        sizes.join(found.select(*keys, "component_id"), keys, "left")
        .select(
            F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the
    smallest id.  Columns are those of ``docs``.  Rows that repeat an id or have
    none are documents of their own, and come after all others."""
    rows = with_own_id(docs, id_col)
    groups = similar_documents(rows, id_col="_row", **options)
    copies = groups.filter("_row <> component_id").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)
