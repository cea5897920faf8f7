"""Near-copy classes: Order MinHash candidates, verified by banded alignment."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from feedlens.llm.texts import map_texts, row_key, shingles, word_hashes
from feedlens.operators.graph import component_labels

#: Texts of a large group are compared in blocks of about this many.
BLOCK = 256
#: The most document ids that are sent to every task.
MAX_BROADCAST_IDS = 1_000_000


def order_minhash(words: np.ndarray, k: int, draws: int, seed: int) -> list[int]:
    """One value per draw: the two least k-word runs, in the order they have in the text.

    Runs are told apart by how often the text had them before, so repetition
    counts. Two texts share a value the more often, the more runs they share in
    the same order, which follows edit similarity.
    """
    runs = shingles(words, k)
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    starts = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]) != 0)
    earlier = np.empty(len(runs), np.uint64)
    earlier[order] = np.arange(len(runs)) - np.repeat(starts, np.diff(starts, append=len(runs)))
    labelled = runs + earlier * np.uint64(0xD6E8FEB86659FD93)
    rng = np.random.default_rng(seed)
    values = []
    for factor in rng.integers(1 << 62, 1 << 63, draws, np.uint64) * np.uint64(2) + np.uint64(1):
        mixed = labelled * factor
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        first = int(mixed.argmin())
        mixed[first] = np.iinfo(np.uint64).max
        low, high = sorted((first, int(mixed.argmin())))
        pair = (int(labelled[low]) * 0xFF51AFD7ED558CCD ^ int(labelled[high])) & (1 << 64) - 1
        values.append(pair - (1 << 63))
    return values


def banded_distance(a: list, b: list, band: int) -> int:
    """Edit distance of two sequences, by alignments that stay within ``band`` of the diagonal.

    Exact if it is at most ``band``; more than ``band`` otherwise. Column j
    holds rows j-band to j+band as bits: ``up`` and ``down`` are the rows whose
    distance is one more or one less than the row before. The window moves one
    row down with each column, and ``total`` follows its last row.
    """
    if abs(len(a) - len(b)) > band:
        return band + 1
    width = 2 * band + 1
    full = (1 << width) - 1
    up, down, total = full ^ ((1 << band) - 1), 0, band
    last = 1 << (width - 1)
    block = max(width, 256)
    for start in range(0, len(b), block):
        at: dict = {}
        for i in range(max(0, start - band), min(len(a), start + block + band)):
            at[a[i]] = at.get(a[i], 0) | 1 << (i + band - start)
        for j, item in enumerate(b[start:start + block]):
            same = at.get(item, 0) >> j & full
            diagonal = (((same & up) + up) ^ up | same | down) & full
            right_up = down | full ^ (diagonal | up)
            right_down = diagonal & up
            total += not diagonal & last
            lower = diagonal >> 1
            up = right_down | full ^ (lower | right_up)
            down = lower & right_up
    # From the window's last row back to the last row of a.
    beyond = (full >> 1) & ~((1 << (len(a) - len(b) + band)) - 1)
    return total - (up & beyond).bit_count() + (down & beyond).bit_count()


def edit_similarity(a: bytes, b: bytes, least: float) -> float:
    """1 - edits / words of the longer text, for texts as packed word hashes; 0 if under ``least``."""
    x, y = (np.frombuffer(s, np.uint32).tolist() for s in (a, b))
    longer = max(len(x), len(y))
    band = int((1 - least) * longer + 1e-9)
    distance = banded_distance(x, y, band)
    return 1 - distance / longer if distance <= band else 0.0


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                similarity: float = 0.8, draws: int = 16, seed: int = 5) -> DataFrame:
    """The near-copy class of each document: ``key``, ``class_key`` and ``n_links``.

    Two texts are linked if turning one into the other takes edits of at most
    20% of the longer one's words (``similarity`` 0.8); classes are the connected
    groups of links, named by their least key. Candidates share an Order MinHash
    value over runs of ``k`` words: practically all texts with 80% of their runs
    in common do, and about half of those with a quarter in common. In each group of texts with a common value,
    all are aligned with two of them, the least and the greatest by a hash of
    their key, so a group of any size gives a number of pairs in proportion.

    Texts with the same words are one text here. Those without words, or null,
    have classes of their own. Rows equal in id and text share their key and
    appear once per row.
    """
    def sketch(texts: list[str | None]) -> list[list]:
        words = [word_hashes(t) for t in texts]
        return [[xxhash.xxh3_128_digest(w.tobytes()) if len(w) else None for w in words],
                [order_minhash(w, k, draws, seed) if len(w) else None for w in words]]

    sketches = map_texts(docs, {"key": row_key(id_col, text_col)}, text_col, lambda: sketch,
                         [StructField("digest", BinaryType()),
                          StructField("sketch", ArrayType(LongType()))]).checkpoint()
    texts = (sketches.where("digest is not null").groupBy("digest")
             .agg(F.min(F.struct("key", "sketch")).alias("first"))
             .select("digest", F.col("first.key").alias("text_key"), F.col("first.sketch").alias("sketch")))

    entries = texts.select("text_key", F.posexplode("sketch").alias("draw", "value"))
    place = F.struct(F.xxhash64("text_key").alias("place"), "text_key")
    groups = (entries.groupBy("draw", "value")
              .agg(F.min(place).alias("low"), F.max(place).alias("high"))
              .where("low != high"))
    pairs = (entries.join(groups, ["draw", "value"])
             .select("text_key", F.explode(F.array("low.text_key", "high.text_key")).alias("other"))
             .where("text_key != other")
             .select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b"))
             .distinct().checkpoint())

    # All further work is on texts that share a value with another one.
    needed = sent(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().checkpoint())
    paired = sketches.join(needed, "key", "left_semi").select(F.col("key").alias("text_key"), "sketch").dropDuplicates(
        ["text_key"]).checkpoint()
    packed = map_texts(
        docs.withColumn("__key", row_key(id_col, text_col)).select(F.col("__key").alias("key"), text_col)
        .join(needed, "key", "left_semi"),
        {"key": F.col("key")}, text_col,
        lambda: lambda part: [[word_hashes(t).astype(np.uint32).tobytes() for t in part]],
        [StructField("words", BinaryType())]).dropDuplicates(["key"]).checkpoint()
    both = (pairs.join(packed.select(F.col("key").alias("a"), F.col("words").alias("words_a")), "a")
            .join(packed.select(F.col("key").alias("b"), F.col("words").alias("words_b")), "b"))
    links = aligned(both, similarity).select("a", "b").checkpoint()
    links = links.unionByName(links_in_groups(paired, packed, links, similarity)).checkpoint()

    classes = component_labels(links)
    linked = (links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key")
              .agg(F.count("*").alias("n_links"))
              .join(classes.select(F.col("name").alias("text_key"), "label"), "text_key"))
    named = (sketches.where("digest is not null").groupBy("digest").agg(F.min("key").alias("text_key"))
             .join(linked, "text_key", "left"))
    return sketches.select("key", "digest").join(named, "digest", "left").select(
        "key", F.coalesce("label", "text_key", "key").alias("class_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def sent(ids: DataFrame) -> DataFrame:
    """Stored ids to join with: few enough go to every task, else the other rows are shuffled to them."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def aligned(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose packed texts are similar enough, with their similarity."""
    @F.pandas_udf(DoubleType())
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edit_similarity(x, y, similarity) for x, y in zip(a, b, strict=True)], dtype=float)

    return pairs.select("a", "b", compare("words_a", "words_b").alias("similarity")).where(
        F.col("similarity") >= similarity)


def links_in_groups(texts: DataFrame, packed: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """Further links ``a, b`` between texts that share a sketch value, so that ``links`` join all similar ones.

    ``texts`` has ``text_key`` and ``sketch`` of all texts that share a value, and ``packed`` the words by ``key``.
    Texts are known to be in one class if they have the same least neighbour by
    hash, themselves included; these aren't compared. A group of up to
    three texts has no pair left to compare. A large one is dealt into blocks, and
    each two blocks are compared on their own. Its largest class has blocks of its
    own, which are only compared with those of the other texts.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = both.groupBy(F.col("a").alias("text_key")).agg(F.min(F.xxhash64("b")).alias("hub"))
    labelled = texts.join(hubs, "text_key", "left").select(
        "text_key", "sketch", F.least(F.xxhash64("text_key"), "hub").alias("label"))
    entries = labelled.select("text_key", "label", F.posexplode("sketch").alias("draw", "value"))
    split = F.col("size") > BLOCK
    open_groups = (entries.groupBy("draw", "value", "label").agg(F.count("*").alias("n"))
                   .groupBy("draw", "value").agg(F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("main"))
                   .where("size > 3 and size > main.n")
                   .select("draw", "value", F.when(split, F.col("main.label")).alias("main"),
                           F.when(split, F.ceil(F.col("main.n") / BLOCK)).otherwise(0).cast("int").alias("first"),
                           F.ceil(F.when(split, F.col("size") - F.col("main.n")).otherwise(1) / BLOCK)
                           .cast("int").alias("blocks")))
    in_main = F.coalesce(F.col("label") == F.col("main"), F.lit(False))
    place = F.xxhash64("text_key", "draw")
    members = (entries.join(open_groups, ["draw", "value"])
               .withColumn("block", F.when(in_main, F.pmod(place, "first"))
                           .otherwise(F.col("first") + F.pmod(place, "blocks")).cast("int"))
               .withColumn("from", F.when(in_main, F.col("first")).otherwise(0))
               .select("draw", "value", "text_key", "block", "from", (F.col("first") + F.col("blocks") - 1).alias("to")))
    cells = (members.join(labelled, "text_key")
             .join(packed.withColumnRenamed("key", "text_key"), "text_key")
             .withColumn("other", F.explode(F.sequence("from", "to")))
             .select("draw", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "text_key", "label", "sketch", "words"))
    key_type = texts.schema["text_key"].dataType
    schema = StructType([StructField("a", key_type), StructField("b", key_type)])
    arrow = to_arrow_schema(schema)

    def compare(cell: pa.Table) -> pa.Table:
        draw, low, high = (cell.column(c)[0].as_py() for c in ("draw", "low", "high"))
        block, label = (cell.column(c).to_numpy() for c in ("block", "label"))
        pairs = []
        if (label != label[0]).any():
            sketch = np.array(cell.column("sketch").to_pylist(), np.int64)[:, :draw]
            pairs = new_links(cell.column("words").to_pylist(), label, sketch, block if low != high else None, similarity)
        keys = cell.column("text_key").combine_chunks()
        at = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.Table.from_arrays([keys.take(pa.array(side)).cast(arrow.field(0).type) for side in at.T], schema=arrow)

    return (cells.groupBy("draw", "value", "low", "high").applyInArrow(compare, schema)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def new_links(texts: list[bytes], label: np.ndarray, earlier: np.ndarray, side: np.ndarray | None,
              least: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all classes that similar texts connect.

    ``label`` tells the classes known so far. Pairs with a common value in
    ``earlier`` are left to another group, and pairs of one ``side`` to another
    cell. An alignment can match no more words than the texts have in common, in
    any order, so only pairs with enough of them are aligned.
    """
    words = [np.frombuffer(t, np.uint32) for t in texts]
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    # Number the words of all texts, the second "the" of a text apart from its first.
    row = np.repeat(np.arange(len(words)), sizes)
    word = np.concatenate(words).astype(np.int64)
    order = np.lexsort((word, row))
    new = np.flatnonzero((np.diff(word[order], prepend=-1) != 0) | (np.diff(row[order], prepend=-1) != 0))
    times = np.arange(len(word)) - np.repeat(new, np.diff(new, append=len(word)))
    _, number = np.unique(word[order] << 24 | times, return_inverse=True)
    has = np.zeros(number.max() + 1, np.int32)

    label = np.unique(label, return_inverse=True)[1]
    # Rare classes first, so that the texts of a large one needn't look for others.
    by_class = np.argsort(np.bincount(label)[label], kind="stable")
    links = []
    for n, i in enumerate(by_class):
        rest = by_class[n + 1:]
        rest = rest[label[rest] != label[i]]
        if side is not None:
            rest = rest[side[rest] != side[i]]
        rest = rest[~(earlier[rest] == earlier[i]).any(1)]
        longer = np.maximum(sizes[rest], sizes[i])
        band = ((1 - least) * longer + 1e-9).astype(int)
        near = longer - np.minimum(sizes[rest], sizes[i]) <= band
        rest, longer, band = rest[near], longer[near], band[near]
        if not len(rest):
            continue
        mine = number[starts[i]:starts[i] + sizes[i]]
        has[mine] = 1
        common = np.add.reduceat(has[number], starts)[rest]
        has[mine] = 0
        for j in rest[longer - common <= band]:
            if label[i] != label[j] and edit_similarity(texts[i], texts[j], least) >= least:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole: DataFrame | None = None,
                     **options) -> DataFrame:
    """One row, with all columns, of each near-copy class: the one with the least id.

    ``whole`` gives the texts to compare where those of ``docs`` have been
    shortened, by id. Only documents that ``docs`` still has are compared, so those
    that are gone link no others. Ids must then tell documents apart: rows without an
    id stay, and so do all rows under an id that stays.
    """
    if whole is not None:
        whole = whole.join(sent(docs.select(id_col).distinct().checkpoint()), id_col, "left_semi")
        classes = near_copies(whole, id_col, text_col, **options).groupBy(F.col("key.id").alias(id_col)).agg(
            F.min("class_key").alias("class_key")).checkpoint()
        first = classes.groupBy("class_key").agg(F.min(id_col).alias("first"))
        copies = classes.join(first, "class_key").where(F.col(id_col) != F.col("first")).select(id_col).checkpoint()
        return docs.join(sent(copies), id_col, "left_anti").select(*docs.columns)
    copies = near_copies(docs, id_col, text_col, **options).where("key != class_key").select("key").distinct()
    once = Window.partitionBy("__key").orderBy("__key")
    return (docs.withColumn("__key", row_key(id_col, text_col))
            .join(copies.withColumnRenamed("key", "__key"), "__key", "left_anti")
            .withColumn("__copy", F.row_number().over(once)).where("__copy = 1").select(*docs.columns))
