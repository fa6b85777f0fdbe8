"""Byte-pair encoding and decoding of whole corpora with a given tokenizer file.

White space never lies inside a token of the tokenizers served here (those whose
pre-tokenizer drops it), so a text's ids are those of its words in order.  The corpus'
frequent words are compiled with their ids into an automaton that workers memory-map;
other words go through the tokenizer's own merges.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.automaton import Lexicon, compile_words
from supplylint.llm.texts import slices
from supplylint.session import ship_library

#: A word enters the lexicon if it makes up this share of all words: so many words at most.
LEXICON_WORDS = 1 << 16
#: Words that a worker remembers; beyond it, it forgets all and looks words up again.
MEMORY_WORDS = 300_000
# str.split() also splits at U+001C to U+001F, which the Unicode property White_Space lacks.
_SPLIT_ONLY = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[%s]+" % "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))))


def words_of(text: str) -> list[str]:
    """The parts of a text between (Unicode) white space."""
    return [w for w in _WHITE.split(text) if w] if _SPLIT_ONLY.search(text) else text.split()


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> list[str]:
    """The words that make up more than 1/size of all words: ``size`` at most.

    Each task counts its words and reports those above that share of its own count; a
    word above the share overall is above it in some task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def report() -> pa.RecordBatch:
            total = counts.total()
            top = [(w, n) for w, n in counts.items() if n * size > total and len(w) < 200]
            counts.clear()
            return pa.RecordBatch.from_pydict(
                {"word": pa.array([None, *(w for w, _ in top)], pa.string()), "n": pa.array([total, *(n for _, n in top)], pa.int64())}
            )

        for part in slices(batches):
            for text in part.column("text").to_pylist():
                counts.update(words_of(text or ""))
            if len(counts) > 1_000_000:
                yield report()
        yield report()

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = found.where("word IS NULL")
    top = found.where("word IS NOT NULL").orderBy(F.desc("n"), "word").limit(size)
    n = (total.first() or [None, 0])[1]
    return [r.word for r in top.collect() if r.n * size > n]


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable bytes stand for
    themselves, the others follow from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class Pieces(dict):
    """Remembers the ids of single pre-tokens; new ones go through the merges."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else "".join(map(self.letters.__getitem__, piece.encode()))
        if len(self) > MEMORY_WORDS:
            self.clear()
        ids = self[piece] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled))
        return ids


class Codec:
    """Encodes and decodes texts inside a worker."""

    def __init__(self, tokenizer: str, lexicon: str | None = None):
        import regex
        from tokenizers import Tokenizer

        plan = json.loads(tokenizer)
        steps = [n["type"] for n in plan["normalizer"]["normalizers"]] + [n["type"] for n in plan["pre_tokenizer"]["pretokenizers"]]
        if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or plan["decoder"]:
            raise ValueError("only lower-casing word tokenizers without a decoder step are served")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in plan["added_tokens"]]
        self.split = regex.compile(plan["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.pieces = Pieces(self.tokenizer.model)
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.lexicon = Lexicon(np.load(lexicon, mmap_mode="r")) if lexicon else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> bytes:
        """Ids of a word that the lexicon lacks."""
        if any(s in word for s in self.special):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if not word.isascii():
            # one sigma for all places in a word, as letters are lowered one by one
            word = unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3")
        word = word.lower()
        return self.pieces[word] if word.isascii() and word.isalpha() else b"".join(map(self.pieces.__getitem__, self.split(word)))

    def learn(self, words: Iterable[str]) -> None:
        new = [w for w in set(words) if w not in self.known]
        if self.lexicon:
            found = self.lexicon.find([w.encode() for w in new])
            self.known.update((w, ids) for w, ids in zip(new, found, strict=True) if ids is not None)
            new = [w for w, ids in zip(new, found, strict=True) if ids is None]
        self.known.update((w, self.merge(w)) for w in new)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        out = []
        words = words_of(text)
        for at in range(0, len(words), MEMORY_WORDS):
            part = words[at : at + MEMORY_WORDS]
            try:
                out.append(b"".join(map(self.known.__getitem__, part)))
            except KeyError:
                if len(self.known) > MEMORY_WORDS:
                    self.known.clear()
                self.learn(part)
                out.append(b"".join(map(self.known.__getitem__, part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones included, as the tokenizer joins them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Add the token ids of every whole text to its row.

    ``docs`` needs text; a null text counts as empty and has no ids.  Returns all other
    columns unchanged with ``token_ids`` (binary: little-endian unsigned 32-bit
    integers), ``n_tokens`` and, on request, ``decoded``: the text that the ids stand
    for.  Columns of these names are replaced.  Repeated rows stay as they are."""
    spark = docs.sparkSession
    ship_library(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    codec = Codec(tokenizer)
    # the order of the UTF-8 bytes is what the automaton needs
    words = sorted(frequent_words(docs), key=str.encode)
    lexicon = compile_words((w.encode(), np.frombuffer(codec.merge(w), "<u4").tolist()) for w in words)
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{os.urandom(8).hex()}.npy")
    np.save(path, lexicon)
    spark.sparkContext.addFile(path)  # Spark copies it to every executor
    name = os.path.basename(path)

    added = [("token_ids", pa.binary(), "binary"), ("n_tokens", pa.int64(), "long"), ("decoded", pa.string(), "string")][: 2 + decoded]
    kept = docs.drop(*(n for n, _, _ in added)).withColumn("text", F.col("text").cast("string"))
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Codec(shared.value, SparkFiles.get(name))
        for part in slices(batches):
            ids = [worker.encode(t or "") for t in part.column("text").to_pylist()]
            columns = [ids, [len(i) // 4 for i in ids], [worker.decode(i) for i in ids] if decoded else None]
            arrays = [pa.array(c, t) for c, (_, t, _) in zip(columns, added, strict=False)]
            yield pa.RecordBatch.from_arrays([*part.columns, *arrays], [*part.schema.names, *(n for n, _, _ in added)])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"{n} {k}" for n, _, k in added)])
    return kept.mapInArrow(run, schema)
