"""Near-duplicate documents by weighted MinHash over multisets of word shingles.

Each text is the multiset of its five-word shingles. A signature holds, for
each of its registers, the earliest point of Poisson processes that run over
the weights of the shingles: a shingle that occurs n times covers the weights
from 0 to n, and the processes are arranged in levels (0-1, 1-2, 2-4, 4-8, ...)
so that a high weight costs few points. Two texts agree in a register with a
probability equal to their weighted Jaccard similarity. Points come in order of
time and stop once no register can change, so long texts need about one point
per shingle.

Signatures are cut into bands. Texts that share a band are compared with the
band's hub, the text that shares most bands with others, and with each other
only as far as they are not connected yet. Every link is verified by the exact
overlap of the multisets, and connected texts form one class. Texts of the same
words are collapsed before all this, so copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.llm.arrays import ALNUM, FOLDED_VALUES, STEP, Slice, mix, owners, runs, span_hashes, text_slices, windows
from tagspark.llm.tables import map_batches, stage
from tagspark.operators.joins import join_small

SHINGLE_WORDS = 5
BANDS = 24
ROWS = 4
KEY_BITS = 44
#: Registers of the long signatures, and texts in a block of them.
SKETCH = 512
BLOCK_TEXTS = 64


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' multisets: sorted keys (text number above the shingle's hash), counts, and a hash of each text's words.

    A text of fewer than five words has one shingle of all its words.
    """
    words = runs(part, ALNUM)
    hashes = span_hashes(part.data, words.starts, words.ends, FOLDED_VALUES)
    found, at = windows(hashes, words.first, SHINGLE_WORDS)
    text = owners(words.first)
    sizes = np.diff(words.first)
    ranks = np.arange(len(hashes)) - np.repeat(words.first[:-1], sizes)
    placed = mix(hashes + ranks.astype(np.uint64) * STEP)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed)])
    whole = mix(sums[words.first[1:]] - sums[words.first[:-1]] + sizes.astype(np.uint64))
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    number = np.concatenate([text[at], short]).astype(np.uint64)
    content = np.concatenate([found, whole[short]]) >> np.uint64(64 - KEY_BITS)
    keys, counts = np.unique((number << np.uint64(KEY_BITS)) | content, return_counts=True)
    return keys, counts, whole


def signatures(keys: np.ndarray, counts: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """The weighted MinHash signature of each text; infinite where a text has no shingle."""
    times = np.full(texts * registers, np.inf)
    text = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
    seed = mix((keys & np.uint64((1 << KEY_BITS) - 1)) + STEP)
    parts, low = [(seed, text, counts, np.zeros(len(keys)), np.ones(len(keys)))], 1
    while (more := counts > low).any():  # the weights from `low` to twice as much
        ones = np.ones(int(more.sum()))
        parts.append((mix(seed[more] ^ mix(np.full(1, low, np.uint64))), text[more], counts[more], low * ones, low * ones))
        low *= 2
    seed, text, weight, low, width = (np.concatenate(x) for x in zip(*parts))
    now, point = np.zeros(len(seed)), 0
    while len(seed):
        draws = int(np.clip(40_000 // len(seed), 1, 64))
        steps = np.arange(point, point + draws, dtype=np.uint64) * STEP
        first = mix(seed[:, None] + steps)
        second = mix(first + np.uint64(1))
        wait = -np.log(((first >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[:, None]
        moment = now[:, None] + np.cumsum(wait, axis=1)
        register = ((second >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        level = low[:, None] + np.floor((second & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 * width[:, None])
        held = level < weight[:, None]
        np.minimum.at(times, (text[:, None] * registers + register.astype(np.int64))[held], moment[held])
        now, point = moment[:, -1], point + draws
        going = now < times.reshape(texts, registers).max(axis=1)[text]
        seed, text, weight, low, width, now = (x[going] for x in (seed, text, weight, low, width, now))
    return times.reshape(texts, registers).astype(np.float32)  # sums of waits may differ in their last bits


def band_hashes(times: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of `rows` registers."""
    values = mix(times.view(np.uint32).astype(np.uint64) + np.uint64(1))
    bands = values.reshape(len(times), -1, rows)
    total = np.zeros(bands.shape[:2], np.uint64)
    for row in range(rows):
        total = mix(total + bands[:, :, row])
    return mix(total + np.arange(bands.shape[1], dtype=np.uint64) * STEP)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            keys, counts, words = shingles(part)
            texts = part.hi - part.lo
            sizes = np.bincount((keys >> np.uint64(KEY_BITS)).astype(np.int64), counts, texts).astype(np.int64)
            bands = band_hashes(signatures(keys, counts, texts)).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)), pa.array(bands.ravel()))
            ids = [batch.column(c).slice(part.lo, texts) for c in ("doc_id", "text_key")]
            yield pa.record_batch([*ids, pa.array(words.view(np.int64)), pa.array(sizes), lists], ["doc_id", "text_key", "words", "shingles", "bands"])


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts."""
    out = []
    for part in text_slices(left):
        (other,) = text_slices(right.slice(part.lo, part.hi - part.lo), most=1 << 62)
        (a, a_counts, _), (b, b_counts, _) = shingles(part), shingles(other)
        both, at, there = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        total = lambda keys, counts: np.bincount((keys >> np.uint64(KEY_BITS)).astype(np.int64), counts, part.hi - part.lo)
        shared = total(both, np.minimum(a_counts[at], b_counts[there]))
        out.append(shared / np.maximum(total(a, a_counts) + total(b, b_counts) - shared, 1))
    return np.concatenate(out) if out else np.empty(0)


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts have at least the similarity `least`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = pa.array(overlaps(batch.column("text"), batch.column("other")) >= least)
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(alike)

    left = texts.select(F.col("words").alias("a"), "text")
    right = texts.select(F.col("words").alias("b"), F.col("text").alias("other"))
    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other"), compare, "a long, b long")


def likely_pairs(members: DataFrame, texts: DataFrame, bands: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of one band but different labels that may reach the similarity `least`.

    Their long signatures, one byte a register, are compared block against
    block in array operations, and only pairs within four standard deviations
    of `least` come out, so a crowded band makes no list of all its pairs. Two
    texts that share several bands come out of the first one alone.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                keys, counts, _ = shingles(part)
                values = mix(signatures(keys, counts, part.hi - part.lo, SKETCH).view(np.uint32).astype(np.uint64)).astype(np.uint8)
                yield pa.record_batch([batch.column("words").slice(part.lo, part.hi - part.lo), pa.array([row.tobytes() for row in values])], ["words", "sketch"])

    floor = SKETCH * (least - 4 * np.sqrt(least * (1 - least) / SKETCH))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (a, a_label, a_sketch, a_bands), (b, b_label, b_sketch, b_bands) = (columns(batch.column(c)[row].values) for c in ("block", "other"))
                alike = np.array([(b_sketch == one).sum(axis=1) >= floor for one in a_sketch])
                left, right = np.nonzero(alike & (a_label[:, None] != b_label))
                shared = (a_bands[left] == b_bands[right]).argmax(axis=1)
                here = a_bands[left, shared] == batch.column("band")[row].as_py()
                pair = np.sort(np.stack([a[left[here]], b[right[here]]]), axis=0)
                yield pa.record_batch([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])

    def columns(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        words, label, sketches, bands = block.flatten()
        sketches = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8)
        return words.to_numpy(), label.to_numpy(), sketches.reshape(len(block), SKETCH), bands.flatten().to_numpy().reshape(len(block), BANDS)

    wanted = texts.join(members.select("words").distinct(), "words", "left_semi").select("words", "text")
    sketches = stage(map_batches(wanted, sketch, "words long, sketch binary"), "sketches")
    counts = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    dealt = members.join(counts, "band").join(sketches.join(bands, "words"), "words").withColumn("number", F.pmod(F.xxhash64("words"), "blocks"))
    blocks = stage(dealt.groupBy("band", "number").agg(F.collect_list(F.struct("words", "label", "sketch", "bands")).alias("block")), "band-blocks")
    other = blocks.select("band", F.col("number").alias("later"), F.col("block").alias("other"))
    return map_batches(blocks.join(other, "band").where("number <= later").select("band", "block", "other"), compare, "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): each node with the smallest node of its component as label.

    Every round ties each node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until all components are stars.
    """
    stars = stage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).where("node <> label").distinct(), "components")
    state = None
    while True:
        both = stars.union(stars.select("label", "node"))
        lowest = both.groupBy("node").agg(F.min("label").alias("low")).withColumn("low", F.least("node", "low"))
        larger = both.join(lowest, "node").where("label > node").select(F.col("label").alias("node"), F.col("low").alias("label")).distinct()
        lowest = larger.groupBy("node").agg(F.min("label").alias("low"))
        smaller = larger.join(lowest, "node").where("label <> low").select(F.col("label").alias("node"), F.col("low").alias("label"))
        stars = stage(smaller.union(lowest).distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars
        state = now


def find_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document with its class of near-duplicates: doc_id, text_key (a hash of id and text) and class_id.

    The class id is the smallest doc_id of the class. Documents are linked if
    their multisets of five-word shingles have a weighted Jaccard similarity of
    at least `least`; letter case (A-Z) and punctuation do not count. Linked
    documents, directly or over others, share a class. A document without
    words, null texts included, is a class of its own. Repeated rows each get
    their row. Other columns of `docs` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    signed = stage(map_batches(rows, _sign, f"doc_id {id_type}, text_key long, words long, shingles long, bands array<long>"), "signatures")
    distinct = signed.where("shingles > 0").groupBy("words").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("bands").alias("bands"), F.count("*").alias("copies")
    )
    distinct = stage(distinct, "distinct-texts")
    bands = distinct.select("words", F.explode("bands").alias("band"))
    crowds = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = stage(bands.join(crowds, "band"), "shared-bands")
    weights = met.groupBy("words").agg(F.sum("size").alias("weight"))
    hubs = met.join(weights, "words").groupBy("band").agg(F.max(F.struct("weight", "words")).alias("hub"))
    to_hubs = met.join(hubs, "band").select(F.col("words").alias("a"), F.col("hub.words").alias("b")).where("a <> b")
    to_hubs = stage(to_hubs.distinct(), "hub-pairs")

    keys = join_small(distinct.select("words", "text_key"), met.select("words").distinct(), "words")
    texts = stage(join_small(rows.select("text_key", "text"), keys, "text_key").dropDuplicates(["words"]), "compared-texts")
    links = stage(verified(to_hubs, texts, least), "links")
    labels = connect(links)

    labelled = met.join(labels.withColumnRenamed("node", "words"), "words", "left").withColumn("label", F.coalesce("label", "words"))
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("band")
    open_bands = labelled.join(mixed, "band").select("band", "words", "label")
    rest = likely_pairs(stage(open_bands, "open-bands"), texts, distinct.select("words", "bands"), least)
    tested = to_hubs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = stage(verified(rest.join(tested, ["a", "b"], "left_anti"), texts, least), "links")
    if more.take(1):
        labels = connect(links.union(more))

    classes = distinct.join(labels.withColumnRenamed("node", "words"), "words", "left").withColumn("label", F.coalesce("label", "words"))
    firsts = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("copies")).where("copies > 1")
    grouped = stage(classes.select("words", "label").join(firsts, "label").select("words", "class_id"), "classes")
    result = join_small(signed.select("doc_id", "text_key", "words"), grouped, "words", "left")
    return result.select("doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents with one of each class of near-duplicates: the one with the smallest doc_id.

    Rows that repeat the kept doc_id stay with it. Of rows that repeat another
    doc_id only those go whose own text is in the class. Null and empty texts
    stay.
    """
    classes = find_near_duplicates(docs, least)
    dropped = stage(classes.where("doc_id <> class_id").select(F.col("text_key").alias("_dropped")).distinct(), "dropped-copies")
    return join_small(docs, dropped, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_dropped"), "left_anti")
