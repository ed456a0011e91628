"""Encode texts with a SentencePiece merge-type vocabulary, and decode the ids.

Merging joins, again and again, the adjacent pieces whose union ranks best. Its result can be found
from left to right without doing all merges: a row of pieces is the result if and only if merging
the text of any two neighbours gives these two again. So the encoder takes the longest piece that
starts at a position and fits its left neighbour, tries shorter ones where none fits, and steps back
where no piece does. Positions from which the rest could not be encoded are marked, so that none is
tried twice and the work grows with the text's length.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Pieces:
    """The vocabulary of a merge-type model that writes unknown characters as bytes."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = {i for i in ids if self.model.is_control(i) or self.model.is_unknown(i)}
        self.byte_ids = [i for i in ids if self.model.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError(f"{model_file} has no pieces for single bytes")
        self.ids = {self.model.id_to_piece(i): i for i in ids if i not in special and not self.model.is_byte(i)}
        self.rank = {piece: -self.model.get_score(i) for piece, i in self.ids.items()}
        self.end = self.model.eos_id()
        self.text = [b"" if i in special else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids):
            self.text[i] = bytes([byte])
        # Pieces that merging never makes cannot be part of a result.
        made = [p for p in self.ids if self.merge(p) == [p]]
        self.matcher = ahocorasick.Automaton()
        for piece in made:
            self.matcher.add_word(piece, (len(piece) - 1, piece))
        self.matcher.make_automaton()
        known = set(made)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in known), None) for p in made}
        # Where no piece has a space after another sign, the words of a text can be encoded apart.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)")
        self.fits = lru_cache(1 << 20)(lambda left, right: self.merge(left + right) == [left, right])
        self.encode_word = lru_cache(1 << 19)(self.encode_part)

    def merge(self, text: str) -> list[str]:
        """Encode a short text by merging: the best pair first, of equal ones the leftmost."""
        row = list(text)
        while True:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(row, row[1:])]
            if not ranks or min(ranks) == np.inf:
                return row
            at = ranks.index(min(ranks))
            row[at:at + 2] = [row[at] + row[at + 1]]

    def split(self, text: str) -> list[str]:
        """The pieces of a text, by backtracking; a character without a piece is itself one."""
        longest = list(text)
        for last, (more, piece) in self.matcher.iter(text):
            longest[last - more] = piece  # matches come by their ends, so the longest is the last
        open_ends = bytearray(b"\x01") * (len(text) + 1)
        row, at = [], 0
        piece = longest[0] if text else None
        while piece is not None:
            left = row[-1] if row else None
            while piece is not None and not (open_ends[at + len(piece)] and (left is None or self.fits(left, piece))):
                piece = self.shorter.get(piece)
            if piece is not None:
                row.append(piece)
                at += len(piece)
                piece = longest[at] if at < len(text) else None
            else:
                open_ends[at] = 0
                piece = row.pop()
                at -= len(piece)
        return row

    def encode_part(self, text: str) -> np.ndarray:
        found = [[self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()] for p in self.split(text)]
        return np.array([*chain.from_iterable(found)], np.int32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text and the end id."""
        parts = self.parts.findall(self.model.normalize(text))
        return np.concatenate([*[self.encode_word(p) if len(p) < 64 else self.encode_part(p) for p in parts],
                               np.array([self.end], np.int32)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts before it."""
        text = b"".join([self.text[i] for i in ids.tolist()]).decode("utf-8", "each_byte")
        return text.removeprefix(" ")


@lru_cache(1)
def load_pieces(model_file: str) -> Pieces:
    """The vocabulary, read once in each Python process."""
    return Pieces(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (with the end id) and ``decoded``, the text of the ids, for every row.

    ``model_file`` is a merge-type SentencePiece model with pieces for single bytes. A null or empty
    text is the end id alone. Repeated rows are encoded each, and other columns are ignored. An
    empty table gives an empty result.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(SparkFiles.get(name))
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                ids = [pieces.encode(t or "") for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [pieces.decode(i) for i in ids]})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(encode, "doc_id long, ids array<int>, decoded string"))


def encoded_documents(spark, sf_dir: str) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them, with the 32k
    vocabulary in ``TOKENIZER_DIR``."""
    docs = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
