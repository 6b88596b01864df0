"""Documents as files of token ids, for training loaders that map files into memory.

The documents are sorted by id and dealt to files in that order.  A file holds

* the ids of its documents end to end, in 2 bytes each (4 for vocabularies
  over 65,536), each document closed by an end id;
* where each document ends, and the document ids, both Elias-Fano coded;
* a tail of fixed size that says how long these parts are.

A loader reads the tail, then any document by two ``select`` calls and one
slice.  ``TokenFile`` does that.

Null texts are empty and hold the end id only.  Documents without an id come
first; rows that repeat an id follow each other, sorted by a hash of their
text.  Every task writes its file under a name of its own and then renames
it, so a task that runs twice leaves one whole file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnspark.llm import elias_fano
from vulnspark.llm.tables import stored
from vulnspark.llm.words import pieces
from vulnspark.sources.workspace import fresh_location

END = 2
_TAIL = "<QQQQ8s"  # bytes of ids, of ends, of document ids; documents without an id; name
_NAME = b"TOKENS01"
_CACHE_WORDS = 1_000_000
_GROUP = 20
_BATCH = 200
_PIECE_BYTES = 4 << 20


class WordEncoder:
    """Token ids of texts, word by word, for tokenizers that drop white space.

    Such a tokenizer never joins characters across white space, so the ids of
    a text are those of its words in turn.  Words come back often; each is
    encoded once and then remembered.  When the memory is full, words that have
    not come back since it was last full are forgotten.

    The memory stays while other tasks run in this process, so it is kept in
    Arrow arrays: they take a tenth of the room that Python objects would.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.type = id_type(self.tokenizer.get_vocab_size())
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.came_back = np.empty(0, bool)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in lines of a few; a token's place in its line tells its word."""
        lines = [" ".join(words[i : i + _GROUP]) for i in range(0, len(words), _GROUP)]
        found = self.tokenizer.encode_batch(lines, add_special_tokens=False)
        heads = np.cumsum([0] + [len(line) + 1 for line in lines]).tolist()
        places = np.array([head + first for head, each in zip(heads, found) for first, _ in each.offsets], np.int64)
        ids = np.array([number for each in found for number in each.ids], self.type)
        ends = np.cumsum([0] + [len(word) + 1 for word in words])
        cuts = np.searchsorted(places, ends) * ids.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of these different words, which are remembered from now on."""
        found = pc.index_in(words, value_set=self.words)
        place = found.fill_null(-1).to_numpy().astype(np.int64)
        is_new = place < 0
        self.came_back[place[~is_new]] = True
        new = words.filter(pa.array(is_new))
        place[is_new] = np.arange(len(self.words), len(self.words) + len(new))
        coded = [self._encode_words(new[i : i + _GROUP * _BATCH].to_pylist()) for i in range(0, len(new), _GROUP * _BATCH)]
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, *coded])
        self.came_back = np.append(self.came_back, np.zeros(len(new), bool))
        ids = self.ids.take(pa.array(place))
        if len(self.words) > _CACHE_WORDS:
            kept = pa.array(self.came_back)
            self.words, self.ids = self.words.filter(kept), self.ids.filter(kept)
            self.came_back = np.zeros(len(self.words), bool)
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian numbers."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary).take(coded.indices)
        _, where, data = ids.buffers()
        bounds = np.frombuffer(where, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])]


class TextEncoder:
    """Token ids of whole texts, for any tokenizer."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.type = id_type(self.tokenizer.get_vocab_size())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(each.ids, self.type).tobytes() for each in found]


@lru_cache(maxsize=1)
def encoder(path: str, by_word: bool) -> WordEncoder | TextEncoder:
    """The encoder of this Python process; tasks that run in it later find the words already known.

    Spark runs a task on every core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return (WordEncoder if by_word else TextEncoder)(path)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class TokenFile:
    """Reads one file of token ids."""

    def __init__(self, uri: str) -> None:
        files, path = FileSystem.from_uri(uri)
        self._file = files.open_input_file(path)
        size = self._file.size()
        self._ids, ends, names, self.unnamed, name = struct.unpack(_TAIL, self._file.read_at(struct.calcsize(_TAIL), size - struct.calcsize(_TAIL)))
        if name != _NAME:
            raise ValueError(f"{uri} is not a token file")
        self.ends = elias_fano.EliasFano(self._file.read_at(ends, self._ids))
        self.names = elias_fano.EliasFano(self._file.read_at(names, self._ids + ends))
        total = self.ends.select(len(self.ends) - 1) if len(self.ends) else 0
        self.type = "<u2" if self._ids == 2 * total else "<u4"

    def __len__(self) -> int:
        return len(self.ends)

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from one position of the file to another."""
        width = np.dtype(self.type).itemsize
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), self.type)

    def document(self, index: int) -> tuple[int | None, np.ndarray]:
        """The id and the token ids of one document."""
        name = self.names.select(index - self.unnamed) if index >= self.unnamed else None
        return name, self.read(self.ends.select(index - 1) if index else 0, self.ends.select(index))


def write_tokens(documents: DataFrame, tokenizer: str, location: str, by_word: bool = False, end: int = END) -> DataFrame:
    """Write token files below ``location`` and return a row for each file.

    Columns: file (its place in the order), uri, documents, tokens.  Set
    ``by_word`` for a tokenizer that drops white space; the ids are the same
    and come several times faster.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer, by_word)
        close = np.array([end], own.type).tobytes()
        place = TaskContext.get().partitionId()
        files, folder = FileSystem.from_uri(location)
        final, draft = f"{folder}/part-{place:06d}.tokens", f"{folder}/_{place:06d}-{uuid.uuid4().hex}"
        files.create_dir(folder, recursive=True)
        lengths, names, unnamed = [], [], 0
        with files.open_output_stream(draft) as out:
            for batch in batches:
                names.append(batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
                unnamed += batch.column(0).null_count
                for data, offsets in pieces(batch.column(1), _PIECE_BYTES):
                    data = data.tobytes()
                    for ids in own.encode([data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]):
                        out.write(ids + close)
                        lengths.append((len(ids) + len(close)) // len(close))
            ends = np.cumsum(lengths, dtype=np.int64)
            indexes = [elias_fano.encode(ends), elias_fano.encode(np.concatenate([np.empty(0, np.int64), *names]))]
            total = int(ends[-1]) if lengths else 0
            out.write(b"".join(indexes) + struct.pack(_TAIL, total * len(close), *map(len, indexes), unnamed, _NAME))
        pa.default_memory_pool().release_unused()  # later tasks in this process may need other amounts
        if lengths:
            files.move(draft, final)
            row = {"file": place, "uri": f"{location}/part-{place:06d}.tokens", "documents": len(lengths), "tokens": total}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("file", pa.int32()), ("uri", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))
        else:
            files.delete_file(draft)

    order = [F.col("doc_id"), F.col("tie")]
    rows = documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    return stored(ordered.mapInArrow(write, "file int, uri string, documents bigint, tokens bigint"))


def read_index(files: DataFrame) -> DataFrame:
    """What the files hold: doc_id, start, n_tokens and ids_crc32 of each document.

    ``start`` counts the ids of all documents before it, in all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from index_file(row["uri"], row["first"])

    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("uri", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    spread = placed.repartition(max(1, files.count()), "uri")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def index_file(uri: str, first: int, documents: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows of ``read_index`` for one file, some documents at a time."""
    file = TokenFile(uri)
    ends = np.concatenate([[0], file.ends.decode()])
    names = pa.array([None] * file.unnamed + file.names.decode().tolist(), pa.int64())
    for start in range(0, len(file), documents):
        own = ends[start : start + documents + 1]
        sums = []
        ids = file.read(int(own[0]), int(own[-1])).astype("<u4")
        for a, b in zip((own[:-1] - own[0]).tolist(), (own[1:] - own[0]).tolist()):
            sums.append(zlib.crc32(ids[a:b]))
        columns = [names[start : start + documents], pa.array(own[:-1] + first), pa.array(np.diff(own)), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenize(spark: SparkSession, documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents to new token files in the shared folder, and index them."""
    return read_index(write_tokens(documents, tokenizer, fresh_location(spark, "tokens"), by_word=True))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The token index of the table ``documents`` in a folder."""
    return tokenize(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer or default_tokenizer())
