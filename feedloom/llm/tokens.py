"""Token ids of whole texts, by the tokenizers and sentencepiece libraries.

Byte-level BPE vocabularies cut a text before every space that stands before another
character and before the line ends that follow one, so a text's ids are those of its
pieces in turn. The encoder remembers the ids of the pieces it has met and passes only
new ones to the library, which is several times faster than passing whole texts.
Vocabularies of any other make get whole texts, as do the rare texts with longer runs
of white space.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces an encoder remembers (about 160 MB). Beyond that it keeps those that the latest texts had again.
MAX_PIECES = 800_000

#: Where one of these ends a word of ASCII letters, its id follows those of the word.
MARKS = tuple(".,;:!?")

#: New pieces that go to the library as one text.
JOINED = 100

#: Stands before the line ends of a piece while the library encodes it.
BEFORE_LINE = " x"

#: Texts are encoded in groups of about this many characters, so that few pieces are held at once.
GROUP_CHARS = 1 << 21


#: How byte-level vocabularies write a space.
SPACE = "\u0120"


def _cuts_at_words(spec: dict) -> bool:
    """Whether ids of pieces cut before single spaces and line ends join up to the ids of the whole text."""
    split = spec.get("pre_tokenizer") or {}
    plain = spec.get("normalizer") is None and spec["model"]["type"] == "BPE"
    by_level = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = all(
        not any(c.isspace() or c in MARKS for c in t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"])
        for t in spec.get("added_tokens", [])
    )
    return bool(plain and by_level and added)


def _spaced(text: str) -> str:
    """A text with a space more before its line ends, to be cut at its spaces.

    An empty piece then tells of a space beside other white space. Texts with carriage returns are
    cut at their own spaces alone, as a run of white space must stay whole.
    """
    if "\r" in text:
        return text.replace(" \n", "  \n")
    # The second and third step put line ends that follow each other back together.
    return text.replace("\n", " \n").replace("\n \n", "\n\n").replace("\n \n", "\n\n")


def _in_run(piece: str) -> bool:
    """Whether a piece's white space may go on in the piece before or after it."""
    return not piece or (piece[0] != "\n" and piece[0].isspace()) or (piece[-1] not in "\r\n" and piece[-1].isspace())


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, name: str, content: bytes):
        self.known: dict[str, bytes] = {}
        self.by_piece = False
        if name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.batch = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            text = content.decode("utf-8")
            model = Tokenizer.from_str(text)
            model.no_truncation()
            model.no_padding()
            self.batch = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.by_piece = _cuts_at_words(json.loads(text))
            if self.by_piece:
                self.opens = np.zeros(model.get_vocab_size(with_added_tokens=True), bool)
                self.opens[[i for token, i in model.get_vocab().items() if token[0] == SPACE]] = True
                self.marks = dict(zip(MARKS, self._packed(list(MARKS))))

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.batch(texts)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is empty.

        Arrow's spare memory is given back, as this process may wait long for its next texts.
        """
        out: list[bytes] = []
        group: list[str] = []
        room = GROUP_CHARS
        for text in texts:
            group.append(text or "")
            room -= len(group[-1])
            if room <= 0:
                out += self._group(group)
                group, room = [], GROUP_CHARS
        out += self._group(group)
        pa.default_memory_pool().release_unused()
        return out

    def _group(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece or not texts:
            return self._packed(texts) if texts else []
        cut = pc.split_pattern(pa.array(map(_spaced, texts), pa.string()), " ")
        first = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        places, pieces = coded.indices.to_numpy().copy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # A text's first piece has no space before it, so each of them has a place of its own.
        heads = cut.values.take(pa.array(first[:-1])).to_pylist()
        places[first[:-1]] = np.arange(len(pieces), len(pieces) + len(heads))
        ids = self._known_ids(pieces)
        ids += (None if head[-1:].isspace() else found for head, found in zip(heads, self._packed(heads)))
        unknown = [at for at, found in enumerate(ids) if found is None]
        in_run = np.zeros(len(ids), bool)
        in_run[unknown] = True
        for at in unknown:
            ids[at] = b""

        # Every piece's ids are copied from one table to where they stand in the texts.
        table = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        starts, sizes = (np.cumsum(sizes, dtype=np.int32) - sizes)[places], sizes[places]
        ends = np.cumsum(sizes, dtype=np.int32)
        packed = table[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1], dtype=np.int32)].tobytes()
        edges = [0, *(4 * ends[first[1:] - 1].astype(np.int64)).tolist()]
        out = list(map(packed.__getitem__, map(slice, edges, edges[1:])))
        whole = np.unique(np.searchsorted(first, np.flatnonzero(in_run[places]), "right") - 1).tolist()
        for at, found in zip(whole, self._packed([texts[at] for at in whole])):
            out[at] = found
        return out

    def _known_ids(self, pieces: list[str]) -> list[bytes | None]:
        """The ids of different pieces with the space before them; None for those in a run of white space."""
        known = self.known
        ids = list(map(known.get, pieces))
        places = [at for at, found in enumerate(ids) if found is None]
        new = [pieces[at] for at in places]
        full = len(known) + len(new) > MAX_PIECES
        again = {p: found for p, found in zip(pieces, ids) if found is not None} if full else known
        # Most new pieces are letters alone, which one quick test tells from all that need a closer look.
        words = {p for p in new if p.isalpha()}
        others = [p for p in new if not p.isalpha() and not _in_run(p)]
        lines = [p for p in others if p[0] == "\n"]
        marked = [p for p in others if p[-1] in MARKS and p.isascii() and p[:-1].isalpha()]
        words.update({p[:-1] for p in marked}.difference(known))
        words.update({p for p in others if p[0] != "\n"}.difference(marked))
        self._learn(list(words), " ")
        self._learn(lines, BEFORE_LINE)
        known.update([(p, known[p[:-1]] + self.marks[p[-1]]) for p in marked])
        for at, found in zip(places, map(known.get, new)):
            ids[at] = found
        self.known = again
        return ids

    def _learn(self, pieces: list[str], before: str) -> None:
        """Remember the ids of pieces, each encoded after ``before``, whose space alone opens an id.

        A single space belongs to the piece; the ids of anything longer are left out.
        """
        skip = 0 if before == " " else 4 * len(self.batch([before])[0])
        for first in range(0, len(pieces), JOINED):
            some = pieces[first : first + JOINED]
            ids = np.array(self.batch([before + before.join(some)])[0], "<u4")
            edges = [*(np.flatnonzero(self.opens[ids]) * 4).tolist(), len(ids) * 4]
            packed = ids.tobytes()
            starts = [at + skip for at in edges[:-1]] if skip else edges[:-1]
            self.known.update(zip(some, map(packed.__getitem__, map(slice, starts, edges[1:])), strict=True))


class Vocabulary:
    """A tokenizer file's content, sent once to every executor.

    With ``keep``, a process holds its encoder from task to task: encoding is faster, but
    about 200 MB stay in each process, whatever runs there next. Without it, the encoder
    ends with the task that asked for it.
    """

    def __init__(self, spark: SparkSession, path: str, keep: bool = True):
        self.keep = keep
        with open(path, "rb") as f:
            content = f.read()
        self.name = os.path.basename(path)
        self.version = hashlib.sha256(content).hexdigest()
        self.content: Broadcast = spark.sparkContext.broadcast(content)

    def __getstate__(self) -> dict:
        return self.__dict__.copy()

    def encoder(self) -> Encoder:
        """This process's encoder, or a new one that only the caller holds."""
        return _encoder(self.version, self) if self.keep else Encoder(self.name, self.content.value)

    def __hash__(self) -> int:
        return hash(self.version)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and other.version == self.version


@lru_cache(maxsize=1)
def _encoder(version: str, vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary.name, vocabulary.content.value)


def default_vocabulary(spark: SparkSession, keep: bool = True) -> Vocabulary:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep)
