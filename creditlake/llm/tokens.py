"""Token ids of whole texts with a public byte-level tokenizer file."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlake.llm.tables import send_small_batches

#: How byte-level BPE splits a text before it merges bytes.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: White space that isn't cut before its last space.
WIDE_SPACE = re.compile(r"\s\s(?:\s|\Z)")
#: The character that stands for each byte in a byte-level vocabulary: itself if it can be
#: seen, else the next one from 256 on.
SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {b: b for b in SEEN} | {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in SEEN)}
#: Pieces whose ids a process remembers; it starts anew beyond.
REMEMBERED = 1_000_000


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    """Path of the lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder(dict):
    """Little-endian 32-bit ids of texts. Most words repeat, so each piece is encoded once.

    A space always begins a piece unless it stands among other white space, so what
    follows a single space up to the next one is remembered as well.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = Spaced(self)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.encoded(piece)
        return ids

    def encoded(self, piece: str) -> bytes:
        characters = piece.encode("utf-8", "replace").decode("latin-1").translate(BYTES)
        tokens = self.model.tokenize(characters)
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def ids(self, text: str) -> bytes:
        if any(name in text for name in self.added):  # these have ids of their own, which the model doesn't know
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if WIDE_SPACE.search(text):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        first, *others = text.split(" ")
        return b"".join(map(self.__getitem__, PIECES.findall(first))) + b"".join(map(self.spaced.__getitem__, others))


class Spaced(dict):
    """Ids of a space and what follows it up to the next one. What is one piece is remembered here alone."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        pieces = PIECES.findall(" " + chunk)
        ids = self.encoder.encoded(*pieces) if len(pieces) == 1 else b"".join(map(self.encoder.__getitem__, pieces))
        self[chunk] = ids
        return ids


#: How the lower-case word tokenizer splits a text, whose white space separates and is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Characters that str.split takes for white space and Unicode doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")


class WordEncoder(Encoder):
    """The same for a file that lower-cases texts and drops white space.

    No token reaches over white space there, so whatever stands between two spaces is
    encoded once and remembered; so are its words, which also stand beside other marks.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.words = Encoder(tokenizer_json)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # each letter by itself: a sigma at the end of a word isn't special
        lower = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        ids = self[chunk] = b"".join(map(self.words.__getitem__, WORDS.findall(lower)))
        return ids

    def ids(self, text: str) -> bytes:
        if any(name in text for name in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        chunks = text.split()
        if SEPARATORS.search(text):
            chunks = regex.split(r"\p{White_Space}+", text)
        return b"".join(map(self.__getitem__, chunks))


def encoder_of(tokenizer_json: str) -> Encoder:
    """The encoder for a tokenizer file; a file that neither fits is refused."""
    kind = json.loads(tokenizer_json)
    steps = [kind["normalizer"], kind["pre_tokenizer"]]
    steps = [x["type"] for step in steps if step for x in step.get("normalizers", step.get("pretokenizers", [step]))]
    if steps == ["ByteLevel"] and kind["pre_tokenizer"]["use_regex"] and not kind["pre_tokenizer"]["add_prefix_space"]:
        return Encoder(tokenizer_json)
    if steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
        return WordEncoder(tokenizer_json)
    raise ValueError(f"no encoder for a tokenizer with the steps {', '.join(steps)}")


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[Column], Column]:
    """A function that counts the tokens of a text column; null has none."""
    send_small_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(model.value)
        for batch in batches:
            yield pd.Series([len(encoder.ids(text or "")) // 4 for text in batch], dtype="int64")

    return tokens
