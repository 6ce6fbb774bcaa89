"""Exact n-gram Jaccard join of a corpus with itself.

The join is the product of the sparse document by n-gram matrix with its
transpose, cut into blocks of n-grams.  Each block adds up how many n-grams its
pairs of documents share; the sums over all blocks are held against bounds that
follow from the two set sizes, and only pairs that can still reach the threshold
are counted in full.

Two rules keep the matrix thin without losing a pair:

* Documents with equal n-gram sets are one row of the matrix.
* A set only enters with its rarest n-grams, as many as it can lack entirely
  without falling below the threshold, plus one.  "Rarest" follows a table of
  counters over the whole corpus, which grows with the corpus up to a fixed size:
  with too few counters, frequent n-grams are lost among the others that share
  their counter.  N-grams of common passages therefore stay out of the product.

An n-gram that still has many documents (a large group of near copies) would
give all pairs of them.  These documents are first compared with one of them.
Those that the links found so far leave apart then meet tile by tile, and each
pair of tiles only gives back links that join two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.components import connected_components
from brook.llm.shingles import mix, shingle_sets
from brook.llm.tables import read_text_table, stored

#: Counters of n-gram frequency: about one for so many bytes of text, at least and at most so
#: many as a power of two, and the rows in which they are moved.
COUNTER_BYTES, LEAST_COUNTER_BITS, MOST_COUNTER_BITS, COUNTER_ROWS = 2048, 20, 24, 64
#: N-grams with more documents than this are compared in two steps.
MANY = 64
#: Size of the hash filter that picks the documents of candidate pairs; it is
#: broadcast, and holds this many longs at most.
FILTER_SLOTS = 1 << 20
#: Documents in a tile, on average, when sets are counted in full.
TILE = 1000
#: N-grams in a tile of one family of documents, on average.  A family has up to ``FEW_TILES``
#: such tiles; a larger one has larger tiles, up to ``LARGE_TILES`` times, before it has more.
TILE_GRAMS, FEW_TILES, LARGE_TILES = 250_000, 8, 16
#: N-grams in a block of the matrix, on average.
BLOCK_GRAMS = 500_000


def _column(batch: pa.RecordBatch | pa.Table, name: str) -> pa.Array:
    column = batch.column(name)
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _set_hash(own: np.ndarray) -> int:
    """One value for a whole set, as a signed long."""
    return int(mix(own + np.uint64(len(own))).sum().astype(np.int64))


def _entering(size, percent: int):
    """How many n-grams of a set of ``size`` enter the matrix."""
    return size + (-percent * size) // 100 + 1


def _counter_bits(docs: DataFrame) -> int:
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max((text_bytes // COUNTER_BYTES).bit_length(), LEAST_COUNTER_BITS), MOST_COUNTER_BITS)


def _counter(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams >> np.uint64(64 - bits)).astype(np.int64)


def _profiles(words_each: int, bits: int):
    """Per document its set size and set hash; per partition, its n-gram counters,
    which stop at 255 (they only serve to put n-grams in order)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            sets = shingle_sets(_column(batch, "text"), words_each)
            if sets:
                found = np.bincount(_counter(np.concatenate(sets), bits), minlength=1 << bits)
                found += counts
                counts = np.minimum(found, 255, out=found).astype(np.uint8)
            n = len(sets)
            yield pa.record_batch([
                _column(batch, "doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["doc_id", "n_shingles", "node", "part", "counts"])
        if counts.any():
            n = COUNTER_ROWS
            yield pa.record_batch([
                pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(range(n), pa.int32()),
                pa.array([pa.compress(c.tobytes(), "zstd", asbytes=True) for c in np.split(counts, n)], pa.binary())],
                ["doc_id", "n_shingles", "node", "part", "counts"])
    return run


def _ranks(bits: int):
    """Adds up the counters of all partitions and ranks them by their logarithm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(pa.decompress(counts, (1 << bits) // COUNTER_ROWS, "zstd"), np.uint8)
                sums[part] = sums.get(part, 0) + counts.astype(np.uint32)
        if sums:
            ranks = [np.minimum(np.log2(s + 1.0) * 2000, 65535).astype(np.uint16).tobytes() for s in sums.values()]
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], ["part", "ranks"])
    return run


def _rarity(profiles: DataFrame, bits: int) -> np.ndarray:
    """For every counter a rank of its frequency, 0 the rarest, in 16 bits."""
    parts = (profiles.where("part is not null").select("part", "counts").repartition("part")
             .mapInArrow(_ranks(bits), "part int, ranks binary"))
    ranks = np.zeros((COUNTER_ROWS, (1 << bits) // COUNTER_ROWS), np.uint16)
    for row in parts.collect():  # COUNTER_ROWS rows
        ranks[row.part] = np.frombuffer(row.ranks, np.uint16)
    return ranks.ravel()


def _postings(words_each: int, percent: int, blocks: int, rarity, bits: int):
    """The thinned matrix, packed by block of n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, places, nodes, sizes, seen = [], [], [], [], set()
            for own in shingle_sets(_column(batch, "text"), words_each):
                n = len(own)
                node = _set_hash(own) if n else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                keep = int(_entering(n, percent))
                grams.append(own[np.argsort(rarity.value[_counter(own, bits)], kind="stable")[:keep]])
                places.append((np.arange(keep) * 255 // keep).astype(np.uint8))
                nodes.append(node)
                sizes.append(n)
            if not grams:
                continue
            lengths = [len(g) for g in grams]
            gram, node = np.concatenate(grams), np.repeat(np.array(nodes, np.int64), lengths)
            size, place = np.repeat(np.array(sizes, np.int32), lengths), np.concatenate(places)
            block = ((mix(gram) >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            block = block[order]
            starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            cut = lambda x: pa.array([p.tobytes() for p in np.split(x[order], starts[1:])], pa.binary())
            yield pa.record_batch([pa.array(block[starts]), cut(gram), cut(node), cut(size), cut(place)],
                                  ["block", "gram", "node", "size", "place"])
    return run


_PRODUCT = "a long, b long, size_a int, size_b int, shared int, gram long"


def _pairs_table(a, b, size_a, size_b, shared=None, gram=None) -> pa.Table:
    some = lambda x, kind: pa.nulls(len(a), kind) if x is None else pa.array(x, kind)
    return pa.table([some(a, pa.int64()), some(b, pa.int64()), some(size_a, pa.int32()), some(size_b, pa.int32()),
                     some(shared, pa.int32()), some(gram, pa.int64())],
                    ["a", "b", "size_a", "size_b", "shared", "gram"])


def _block_product(percent: int, many: int):
    """One block: how many n-grams each pair shares.  Of an n-gram with more than
    ``many`` documents: each document beside one of them (``shared`` is null), and
    the list itself (``gram`` is set, ``size_b`` the n-grams from this one on)."""
    def run(block: pa.Table) -> pa.Table:
        whole = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in block.column(name).to_pylist()])
        gram, node, size = whole("gram", np.uint64), whole("node", np.int64), whole("size", np.int32)
        place = whole("place", np.uint8)
        order = np.lexsort((node, size, gram))
        gram, node, size, place = gram[order], node[order], size[order], place[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1]))  # copies from other batches go
        gram, node, size, place = gram[new], node[new], size[new], place[new]
        starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        lengths = np.diff(np.append(starts, len(gram)))
        length, first = np.repeat(lengths, lengths), np.repeat(starts, lengths)
        big = length > many
        # how many of its n-grams a document has from this one on, in order of rarity
        rest_of = size[big] - place[big].astype(np.int64) * _entering(size[big].astype(np.int64), percent) // 255
        tables = [_pairs_table(node[big], None, size[big], rest_of.astype(np.int32), gram=gram[big].view(np.int64))]
        # the document with the fewest rarer n-grams is the one least edited
        inner = np.lexsort((node, place, gram))[first]
        rest = np.flatnonzero(big & (np.arange(len(gram)) != inner))
        low, high = np.minimum(size[inner[rest]], size[rest]), np.maximum(size[inner[rest]], size[rest])
        rest = rest[100 * low.astype(np.int64) >= percent * high.astype(np.int64)]
        stars = np.unique(np.stack([np.minimum(node[inner[rest]], node[rest]), np.maximum(node[inner[rest]], node[rest])]), axis=1)
        tables.append(_pairs_table(*stars, None, None))
        left, right = [], []
        at = np.flatnonzero(~big & (length > 1))
        for step in range(1, many):
            at = at[at + step < first[at] + length[at]]
            at = at[100 * size[at].astype(np.int64) >= percent * size[at + step].astype(np.int64)]
            if not len(at):
                break
            left.append(at)
            right.append(at + step)
        if left:
            left, right = np.concatenate(left), np.concatenate(right)
            a, b = np.minimum(node[left], node[right]), np.maximum(node[left], node[right])
            swap = node[left] > node[right]
            size_a, size_b = np.where(swap, size[right], size[left]), np.where(swap, size[left], size[right])
            order = np.lexsort((b, a))
            a, b, size_a, size_b = a[order], b[order], size_a[order], size_b[order]
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            tables.append(_pairs_table(a[starts], b[starts], size_a[starts], size_b[starts],
                                       np.diff(np.append(starts, len(a)))))
        return pa.concat_tables(tables)
    return run


def _within_reach(product: DataFrame, percent: int) -> DataFrame:
    """Pairs of short lists that may still reach the threshold.  Beyond the n-grams
    counted, a pair shares at most those that both have on long lists, and what the
    larger set keeps out of the matrix."""
    counted = product.where("shared is not null").groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
    on_long = product.where("gram is not null").groupBy("a").agg(F.count("*").alias("long_a"))
    counted = (counted.join(on_long, "a", "left")
               .join(on_long.select(F.col("a").alias("b"), F.col("long_a").alias("long_b")), "b", "left"))
    larger = F.greatest("size_a", "size_b").cast("long")
    most = (F.col("shared") + F.least(F.coalesce("long_a", F.lit(0)), F.coalesce("long_b", F.lit(0)))
            + F.ceil(larger * percent / 100) - 1)
    return counted.where(most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent).select("a", "b")


def _sets(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {_set_hash(s): s for s in shingle_sets(_column(batch, "text"), words_each) if len(s)}
            yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary())],
                                  ["node", "grams"])
    return run


def _count_in_full(percent: int):
    """The pairs of two tiles of documents that reach the threshold."""
    def run(pairs: pa.Table, members: pa.Table) -> pa.Table:
        sets = dict(zip(members.column("node").to_pylist(), (np.frombuffer(g, np.uint64) for g in members.column("grams").to_pylist())))
        linked = []
        for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
            both = np.concatenate([sets[a], sets[b]])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= percent * (len(both) - shared))
        return pairs.filter(pa.array(linked, pa.bool_())).select(["a", "b"]).rename_columns(["u", "v"])
    return run


def _sets_of(nodes: DataFrame, docs: DataFrame, words_each: int) -> DataFrame:
    """The whole n-gram sets of ``nodes``, and of a few others that share a filter slot: ``(node, grams)``."""
    slot = F.pmod("node", F.lit(FILTER_SLOTS))
    wanted = nodes.select(slot.alias("slot")).distinct()
    return (docs.select("text").mapInArrow(_sets(words_each), "node long, grams binary")
            .join(F.broadcast(wanted), slot == F.col("slot"), "left_semi")
            .groupBy("node").agg(F.first("grams").alias("grams")))


def _links(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets reach the threshold, as ``(u, v)``.

    Documents are dealt into tiles; a set travels once to each pair of tiles in which
    it has partners, however many these are.
    """
    nodes = pairs.select(F.col("a").alias("node")).distinct().union(pairs.select("b").distinct())
    # pairs of tiles enough for all partitions
    least_tiles = math.isqrt(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tiles = max(1 + nodes.agg(F.approx_count_distinct("node")).first()[0] // TILE, least_tiles)
    tile = lambda node: F.pmod(F.xxhash64(node), F.lit(tiles))
    dealt = pairs.select("a", "b", F.least(tile("a"), tile("b")).alias("low"), F.greatest(tile("a"), tile("b")).alias("high"))
    of_tiles = lambda side: dealt.select(F.col("low").alias("of_low"), F.col("high").alias("of_high"), F.col(side).alias("node")).distinct()
    members = of_tiles("a").union(of_tiles("b")).distinct().join(_sets_of(nodes, docs, words_each), "node")
    return (dealt.groupBy("low", "high").cogroup(members.groupBy("of_low", "of_high"))
            .applyInArrow(_count_in_full(percent), "u long, v long"))


def _join_components(percent: int):
    """Two tiles of one family: links between documents of different components, as
    many as it takes to join them."""
    def run(tile: pa.Table) -> pa.Table:
        column = lambda name: _column(tile, name)
        node, size = column("node").to_numpy(), column("size").to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in column("grams").to_pylist()]
        left, right = (np.flatnonzero(column(side).to_numpy(zero_copy_only=False)) for side in ("on_left", "on_right"))
        component = np.unique(column("component").to_numpy(), return_inverse=True)[1]
        shared = column("shared_grams")
        bounds = np.append(0, np.cumsum(pc.list_value_length(shared).to_numpy()))
        gram, rest = (shared.flatten().field(name).to_numpy() for name in ("gram", "rest"))
        owner = np.repeat(np.arange(len(node)), np.diff(bounds))
        posting = np.flatnonzero(np.isin(owner, right))
        posting = posting[np.argsort(gram[posting], kind="stable")]
        links = []
        for a in left.tolist():
            own = slice(bounds[a], bounds[a + 1])
            first, last = (np.searchsorted(gram[posting], gram[own], side) for side in ("left", "right"))
            lengths = last - first
            at = posting[np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)]
            b, rest_a = owner[at], np.repeat(rest[own], lengths)
            enough = np.minimum(rest_a, rest[at]) * (100 + percent) >= (size[a] + size[b]) * percent
            for b in np.unique(b[enough & (component[b] != component[a])]).tolist():
                if component[a] == component[b]:  # joined by a link found meanwhile
                    continue
                both = np.concatenate([sets[a], sets[b]])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    links.append((node[a], node[b]))
                    component[component == component[b]] = component[a]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"])
    return run


def _tiles(grams: str) -> str:
    """Number of tiles for so many n-grams.  Each document travels once to every tile of its
    family, so the tiles of a growing family grow before their number does."""
    return f"greatest(least({grams} div {TILE_GRAMS}, {FEW_TILES}), {grams} div {LARGE_TILES * TILE_GRAMS}) + 1"


def _links_apart(product: DataFrame, links: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links of documents on one long list that ``links`` leave apart, enough to join
    their components.

    Lists within one component need nothing more.  Documents that the others tie
    together are a family, dealt into tiles by its number of n-grams.  Its largest
    component is not compared with itself, so what travels grows with the documents
    outside of it.  Two documents are only compared where they share an n-gram after
    which both have enough others for the threshold.
    """
    lists = (product.where("gram is not null")
             .select("gram", F.col("a").alias("node"), F.col("size_a").cast("long").alias("size"), F.col("size_b").cast("long").alias("rest"))
             .join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    several = (lists.groupBy("gram").agg(F.min("node").alias("first_node"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("gram", "first_node"))
    lists = stored(lists.join(several, "gram"), "ngram-lists")
    families = connected_components(lists.select(F.col("node").alias("u"), F.col("first_node").alias("v")))
    members = (lists.groupBy("node", "component", "size").agg(F.collect_list(F.struct("gram", "rest")).alias("shared_grams"))
               .join(families.withColumnRenamed("component", "family"), "node"))
    largest = (members.groupBy("family", "component").agg(F.sum("size").alias("grams_in"))
               .groupBy("family").agg(F.max(F.struct("grams_in", "component")).alias("main"), F.sum("grams_in").alias("grams_in"))
               .select("family", F.col("main.component").alias("main"),
                       F.expr(_tiles("main.grams_in")).alias("main_tiles"),
                       F.expr(_tiles("(grams_in - main.grams_in)")).alias("other_tiles")))
    tile = F.expr("pmod(xxhash64(node), if(component = main, main_tiles, other_tiles))")
    beside_main = "transform(sequence(0, main_tiles - 1), t -> struct(t as low, -1 - tile as high, true as on_left, false as on_right))"
    beside_others = ("transform(sequence(0, other_tiles - 1), t -> struct(least(t, tile) as low, greatest(t, tile) as high, "
                     "tile <= t as on_left, tile >= t as on_right))")
    of_main = "transform(sequence(0, other_tiles - 1), t -> struct(tile as low, -1 - t as high, false as on_left, true as on_right))"
    return (members.join(largest, "family").withColumn("tile", tile)
            .join(_sets_of(lists.select("node"), docs, words_each), "node")
            .select("family", "node", "component", "size", "shared_grams", "grams",
                    F.expr(f"inline(if(component = main, {of_main}, concat({beside_main}, {beside_others})))"))
            .groupBy("family", "low", "high").applyInArrow(_join_components(percent), "u long, v long"))


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 75) -> DataFrame:
    """Classes of documents linked by n-gram sets with a Jaccard similarity of at
    least ``percent`` / 100: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    There is one row per input row.  ``component_id`` is the smallest ``doc_id``
    reachable over links, the document's own included.  Null texts and texts
    without words have no n-grams and stay alone; repeated rows and equal texts
    are linked; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bits = _counter_bits(docs)
    profiles = stored(docs.mapInArrow(_profiles(words_each, bits), "doc_id long, n_shingles long, node long, part int, counts binary"),
                      "ngram-profiles")
    rarity = spark.sparkContext.broadcast(_rarity(profiles, bits))
    entering = (profiles.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent) // 100
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entering // (2 * BLOCK_GRAMS))
    blocks = 2 * partitions
    product = stored(docs.mapInArrow(_postings(words_each, percent, blocks, rarity, bits),
                                     "block int, gram binary, node binary, size binary, place binary")
                     .repartition(partitions, "block").groupBy("block").applyInArrow(_block_product(percent, MANY), _PRODUCT), "ngram-product")
    beside_one = product.where("shared is null and gram is null").select("a", "b").distinct()
    links = stored(_links(stored(_within_reach(product, percent).union(beside_one), "ngram-pairs"), docs, words_each, percent), "ngram-links")
    if product.where("gram is not null").limit(1).count():
        links = stored(links.union(_links_apart(product, links, docs, words_each, percent)), "ngram-links")
    rows = profiles.where("part is null").select("doc_id", "n_shingles", "node")
    texts = (rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_doc"))
             .join(connected_components(links), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    ids = texts.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (rows.join(texts.join(ids, "component").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_class(docs: DataFrame, words_each: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` without those similar to an earlier one: of each class the row with
    the smallest ``doc_id`` stays, with all its columns.

    Rows without ``doc_id`` come last in their class.  Rows with equal ``doc_id`` and
    text are the same document, of which one row stays.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key"))
    classes = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "doc.text"), words_each, percent)
    ids = keyed.select("row_key", F.col("doc.doc_id").cast("long").alias("doc_id")).distinct()
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = (classes.select(F.col("doc_id").alias("row_key"), "component_id").join(ids, "row_key")
            .groupBy("component_id").agg(F.min(rank).alias("first")).select("first.row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def similar_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the stored documents."""
    return similar_documents(read_text_table(spark, tables_dir, "documents"))
