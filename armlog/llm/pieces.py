"""Encoding texts into the pieces of a SentencePiece byte-pair model, and back.

Words repeat, so each distinct one is encoded once.  Its substrings of up to the longest
piece's length are joined to the piece table; the matches are the edges of the word's
lattice.  Spark folds them in the order in which the model would merge them and keeps the
cuts that remain.  Workers then look the cuts up in shared files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armlog.llm.batches import derive, shared
from armlog.llm.hash_files import HashFiles, new_folder, store

BLANK = "▁"  # stands for a blank in pieces, where it only comes first or alone
# Kinds of characters, the first 592 by code: Latin letters are told from others.
_OTHER, _LETTER, _BLANK, _BREAK = range(4)
_KINDS = np.array([_LETTER if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA) else _OTHER for c in range(0x250)])
_KINDS[ord("\n")] = _BREAK
LONGEST = 60  # characters of a word whose cuts fit into one long
ROWS = 500  # texts taken at a time: their chunks and pieces need many times their own room
BLOCK = 50_000  # chunks cut at a time
_CUTS = np.dtype([("word", "u8"), ("cuts", "i8")])


def _kinds(text: str, kinds: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes == ord(BLANK), _BLANK, np.append(kinds, _OTHER)[np.minimum(codes, len(kinds))])


class Pieces:
    """The pieces of a model: ids, merge ranks, and the bytes each id stands for."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.bytes.append(b"")
            else:
                self.ids[piece] = i
                self.bytes.append(piece.replace(BLANK, " ").encode())
        self.spelled = pa.array(self.bytes, pa.binary())
        self.pieces, self.numbers = pa.array(self.ids, pa.string()), np.array([*self.ids.values()], np.int32)
        # Words end where the kind of character changes, unless some piece goes on there.
        self.kinds = _KINDS
        if any(len(set(_kinds(p.lstrip(BLANK), _KINDS))) > 1 for p in self.ids):
            self.kinds = np.where(_KINDS == _BREAK, _BREAK, _OTHER)

    def __reduce__(self) -> tuple:
        return Pieces, (self.model,)

    def table(self, spark: SparkSession) -> DataFrame:
        """(piece, turn, again, rank): when a piece's merge is tried.

        Merges go by rank.  If a part of a piece has a later rank than the piece, the
        piece is tried again right after that part has been made.
        """
        rank = {p: int(-self.library.get_score(i)) for p, i in self.ids.items() if len(p) > 1}
        rows = []
        for piece, own in rank.items():
            parts = [(piece[:k], piece[k:]) for k in range(1, len(piece))]
            late = {rank.get(x, 0) for pair in parts if all(y in self.ids for y in pair) for x in pair}
            rows += [(piece, own, 0, own), *((piece, x, 1, own) for x in late if x > own)]
        return spark.createDataFrame(rows, "piece string, turn long, again long, rank long")

    def starts(self, word: str) -> np.ndarray:
        """Which characters of a long word start a piece, by the library; a line break keeps its blank apart."""
        ids = self.library.encode("\n" + word.replace(BLANK, " "))[2:]
        ends = np.cumsum([0, *[len(self.bytes[i]) for i in ids]])
        return np.isin(np.cumsum([0, *[len(c.encode()) for c in word[:-1].replace(BLANK, " ")]]), ends)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the blank that encoding puts first."""
        return b"".join([self.bytes[i] for i in ids]).decode(errors="replace").removeprefix(" ")


def load(path: str) -> Pieces:
    with open(path, "rb") as file:
        return Pieces(file.read())


def _chunks(texts: pa.Array) -> pa.ListArray:
    """Every text, with a blank put first, cut before the first blank of each run.

    That blank is left out; the others of its run are written as ``BLANK``.  A null or
    empty text gives null.
    """
    empty = pc.equal(texts, "").fill_null(True).to_numpy(zero_copy_only=False)
    texts = texts.take(pa.array(np.arange(len(texts)), mask=empty))
    texts = pc.binary_join_element_wise(" ", pc.replace_substring(texts, BLANK, " "), "")
    texts = pc.replace_substring(texts, "  ", " " + BLANK)
    texts = pc.replace_substring(texts, BLANK + " ", BLANK + BLANK)
    return pc.split_pattern(pc.utf8_slice_codeunits(texts, 1), " ")


def _ends(lengths: pa.Array | np.ndarray) -> np.ndarray:
    """Where consecutive runs start, and the end."""
    return np.concatenate([[0], np.cumsum(lengths)])


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """Consecutive runs of UTF-8 bytes as strings."""
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


@dataclass
class _Words:
    """The words of some chunks: bytes, and where characters (in bytes), chunks and words (in characters) start."""

    data: np.ndarray
    chars: np.ndarray
    chunks: np.ndarray
    words: np.ndarray

    def strings(self, starts: np.ndarray) -> pa.StringArray:
        return _strings(self.data, self.chars[starts])


def _words(chunks: pa.Array, kinds: np.ndarray) -> _Words:
    """Cut chunks into words that no piece crosses: blanks with the run of one kind after them, or a line break."""
    text = "".join([BLANK + x for x in chunks.to_pylist()])
    data = np.frombuffer(text.encode(), np.uint8)
    kind = _kinds(text, kinds)
    start = np.zeros(len(kind) + 1, bool)
    owners = _ends(pc.add(pc.utf8_length(chunks), 1))
    start[owners] = True
    before, here = kind[:-1], kind[1:]
    start[1:-1] |= (before != here) & (before != _BLANK) | (before == _BREAK) | (here == _BREAK)
    return _Words(data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)), owners, np.flatnonzero(start))


def _distinct_words(docs: DataFrame, text: str, kinds: np.ndarray, parts: int, most: int = 300_000) -> DataFrame:
    """(word, hash) of all texts, dealt to ``parts`` partitions by hash: each word will become many rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[str] = set()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                chunks = _chunks(whole["text"].slice(at, ROWS)).flatten().unique()
                for k in range(0, len(chunks), BLOCK):
                    words = _words(chunks.slice(k, BLOCK), kinds)
                    found.update(words.strings(words.words).unique().to_pylist())
                if len(found) >= most:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["word"])
                    found = set()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["word"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string")
    # The hash is only added after the shuffle, as it doesn't compress.
    return found.repartition(parts, F.xxhash64("word")).withColumn("hash", F.xxhash64("word")).distinct()


def lattice_cuts(words: DataFrame, pieces: Pieces, key: str = "word") -> DataFrame:
    """(``key``, cuts): bit k is set if a piece ends or starts at character k.

    ``words`` has distinct strings of 2 to ``LONGEST`` characters, told apart by ``key``; a
    number sorts faster than the word.  A word in which no two characters form a piece has no row.
    """
    table = pieces.table(words.sparkSession)
    # The first three characters tell how long a piece may be; two may always be one.
    sizes = table.where("length(piece) > 2").groupBy(F.substring("piece", 1, 3).alias("head"))
    sizes = sizes.agg(F.collect_set(F.length("piece")).alias("sizes"))
    n = F.length("word")
    edges = words.select(*dict.fromkeys([key, "word"]), n.alias("n"), F.explode(F.sequence(F.lit(0), n - 2)).alias("start"))
    edges = edges.withColumn("head", F.expr("substring(word, start + 1, 3)")).join(F.broadcast(sizes), "head", "left")
    size = F.explode(F.expr("concat(array(2), coalesce(sizes, array()))")).alias("size")
    edges = edges.select(*dict.fromkeys([key, "word"]), "n", "start", size).where("start + size <= n")
    piece = F.expr("coalesce(substring(word, start + 1, size), '')")  # never null, so not looked at twice
    edges = edges.select(key, "n", "start", "size", piece.alias("piece"))
    # An edge is one number that sorts by turn, then rank, then place.
    edge = F.expr("shiftleft(2L * turn + again, 32) | shiftleft(rank, 12) | shiftleft(start, 6) | size")
    lattice = edges.join(F.broadcast(table), "piece").select(key, "n", edge.alias("edge"))
    lattice = lattice.groupBy(key).agg(F.max("n").alias("n"), F.sort_array(F.collect_list("edge")).alias("edges"))

    def bit(place: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))

    def merge(cuts: Column, e: Column) -> Column:
        # A merge needs both ends and exactly one cut between them, which it removes.
        start = F.shiftright(e, 6).bitwiseAND(63)
        left, right = bit(start), bit(start + e.bitwiseAND(63))
        inner = cuts.bitwiseAND(right - left - left)
        one = (inner != 0) & (inner.bitwiseAND(inner - 1) == 0)
        return F.when(one & (cuts.bitwiseAND(left + right) == left + right), cuts - inner).otherwise(cuts)

    every = F.expr("shiftleft(2L, n) - 1")
    return lattice.select(key, F.aggregate("edges", every, merge).alias("cuts"))


@dataclass
class Encoder:
    """A model's pieces and the folder with the cuts of a corpus's words."""

    pieces: Pieces
    folder: str
    files: int


def prepare(docs: DataFrame, pieces: Pieces, text: str = "text") -> Encoder:
    """Cut all distinct words of ``docs`` and store the cuts in the shared checkpoint folder."""
    spark = docs.sparkSession
    files = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = new_folder(spark, "word-cuts")
    words = _distinct_words(docs, text, pieces.kinds, files).where(F.length("word").between(2, LONGEST))
    cuts = lattice_cuts(words, pieces, "hash")
    number = F.expr(f"cast(shiftright(shiftrightunsigned(hash, 32) * {files}L, 32) as int)")

    def write(key: tuple, found: pa.Table) -> pa.Table:
        stored = np.zeros(len(found), _CUTS)
        stored["word"], stored["cuts"] = found["hash"].to_numpy().view(np.uint64), found["cuts"].to_numpy()
        store(folder, f"cuts-{key[0].as_py()}", np.sort(stored, order="word"))
        return pa.table({"rows": pa.array([len(found)], pa.int64())})

    cuts.withColumn("file", number).groupBy("file").applyInArrow(write, "rows long").agg(F.sum("rows")).collect()
    return Encoder(pieces, folder, files)


def _encode_chunks(chunks: pa.Array, pieces: Pieces, stored: HashFiles) -> pa.ListArray:
    """The ids of every chunk with its blank; a character without a piece becomes bytes."""
    found = _words(chunks, pieces.kinds)
    words = found.strings(found.words).dictionary_encode()
    hashes = [xxhash.xxh64_intdigest(w, 42) for w in words.dictionary.cast(pa.binary()).to_pylist()]
    hashes = np.array(hashes, np.uint64)
    order = np.argsort(hashes)
    cuts = np.zeros(len(hashes), np.int64)
    cuts[order] = stored.find(hashes[order])["cuts"]

    sizes = np.diff(found.words)
    cuts = np.repeat(cuts[words.indices.to_numpy()], sizes)
    place = np.arange(len(cuts)) - np.repeat(found.words[:-1], sizes)
    begins = (place == 0) | (cuts == 0) | (cuts >> np.minimum(place, 63) & 1 == 1)
    for k in np.flatnonzero(sizes > LONGEST):
        begins[found.words[k] : found.words[k + 1]] = pieces.starts(words[int(k)].as_py())

    starts = np.append(np.flatnonzero(begins), len(begins))
    number = pc.index_in(found.strings(starts), value_set=pieces.pieces)
    spelled = number.is_null().to_numpy(zero_copy_only=False)
    at = found.chars[starts]
    sizes = np.where(spelled, np.diff(at), 1)
    ends = _ends(sizes)
    ids = np.repeat(pieces.numbers[number.fill_null(0).to_numpy()], sizes)
    if spelled.any():
        place = np.arange(len(ids)) + np.repeat(at[:-1] - ends[:-1], sizes)
        spelled = np.repeat(spelled, sizes)
        ids[spelled] = np.array(pieces.byte_ids, np.int32)[found.data[place[spelled]]]
    owners = ends[np.searchsorted(starts, found.chunks)]
    return pa.ListArray.from_arrays(pa.array(owners, pa.int32()), pa.array(ids))


def encode(docs: DataFrame, encoder: Encoder, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``piece_ids``, the whole text's pieces as the model's library gives them, to the kept columns.

    ``restored`` tells whether decoding them gives the text again.

    A null or empty text has none.  Words of more than ``LONGEST`` characters are left to
    the library, as the cuts of longer ones don't fit into a number.
    """
    folder, files = encoder.folder, encoder.files
    sent = shared(docs.sparkSession, encoder.pieces)

    def start() -> Callable[[pa.RecordBatch], list]:
        pieces, stored = sent(), HashFiles(folder, "cuts", files, _CUTS)

        def compute(batch: pa.RecordBatch) -> list:
            chunks = _chunks(batch[text])
            found = chunks.flatten().dictionary_encode()
            blocks = [found.dictionary.slice(k, BLOCK) for k in range(0, len(found.dictionary), BLOCK)]
            none = pa.array([], pa.list_(pa.int32()))
            ids = pa.concat_arrays([none, *[_encode_chunks(x, pieces, stored) for x in blocks]]).take(found.indices)
            # Texts end where their last chunks do.
            ends = _ends(ids.value_lengths())[_ends(chunks.value_lengths().fill_null(0))]
            ids = ids.flatten()
            # Decoding gives the blank that encoding puts first.
            plain = pieces.spelled.take(ids)
            places = _ends(pc.binary_length(plain))[ends]
            data = memoryview(plain.buffers()[2] or b"").cast("B")
            whole = [x.as_py() or "" for x in batch[text]]
            restored = [
                data[a:b] == (f" {x}".encode() if x else b"")
                for x, a, b in zip(whole, places[:-1].tolist(), places[1:].tolist(), strict=True)
            ]
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), restored]

        return compute

    return derive(docs, keep, [text], "piece_ids array<int>, restored boolean", start, ROWS)


def decode(encoded: DataFrame, pieces: Pieces, keep: list[str], ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of the ids, to the kept columns; null or no ids give an empty text."""
    sent = shared(encoded.sparkSession, pieces)

    def start() -> Callable[[pa.RecordBatch], list]:
        known = sent()
        return lambda batch: [pa.array([known.decode(x.as_py() or []) for x in batch[ids]], pa.string())]

    return derive(encoded, keep, [ids], "decoded string", start)
