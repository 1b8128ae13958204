"""BPE encoding and decoding with forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged across, so a text
may be cut there with certainty.  White space, which this kind of tokenizer drops, and its
word pattern cut a text into words; within a word every such pair cuts again.  The
fragments are encoded one by one and their ids concatenated; words that were seen before,
and fragments before the last of a word, are looked up.

The tokenizer is a ``tokenizers`` JSON file of a byte-level BPE model that drops white
space.  Null and empty texts give no ids and decode to the empty text."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from hashlib import sha256
from itertools import chain

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from formwatch.llm.common import ship_package, text_or_empty

# Latin letters up to here are composed already, have one lower case wherever they stand,
# and fall in the same classes in every Unicode version.  Other texts, and those with the
# separators that only Python takes for white space, go through the library's own steps.
BEYOND_LATIN = regex.compile("[^\x00-\x1b\x20-\u024f]")
LATIN = "".join(map(chr, range(0x250)))


def latin_word_finder(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of the pattern for lower-cased Latin text.

    ``re`` is faster than ``regex`` but knows no ``\\p{L}``, so sets get their Latin members by name."""
    if r"\p" in regex.sub(r"\[.*?\]", "", pattern):  # outside a set, members would read as a sequence
        return regex.compile(pattern).findall
    known = sorted({*LATIN, *LATIN.lower()})  # some of these letters have their lower case beyond
    return re.compile(re.sub(r"\\p\{\w+\}", lambda kind: re.escape("".join(
        c for c in known if regex.match(kind[0], c))), pattern)).findall


class Kept(dict):
    """Results of ``make`` for short keys, forgotten all at once when there are too many."""

    def __init__(self, make, max_entries: int = 250_000, max_chars: int = 60):
        super().__init__()
        self.make, self.max_entries, self.max_chars = make, max_entries, max_chars

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self.make(key)
        if len(key) <= self.max_chars:
            if len(self) >= self.max_entries:
                self.clear()
            self[key] = value
        return value


class Codec:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if len(splits) != 1 or regex.findall(splits[0], " \t\n"):
            raise ValueError("white space is a certain boundary only for tokenizers that drop it")
        self.find_words = latin_word_finder(splits[0])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        plain = (t.removesuffix(suffix) for t in model["vocab"])
        self.inside = {pair for t in plain for pair in zip(t, t[1:])}
        bare = {**spec, "added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
        self.word_end = Tokenizer.from_str(json.dumps(bare)).model
        word_middle = Tokenizer.from_str(json.dumps({**bare, "model": {**model, "end_of_word_suffix": None}})).model
        self.numbers = list(range(len(self.tokens)))  # one object per id, shared by all that is kept
        self.middles = Kept(lambda fragment: self.ids_of(word_middle, fragment))
        self.spelled = Kept(self.encode_bytes)
        self.words = Kept(self.encode_word, max_entries=300_000)
        # The model's alphabet: printable bytes stand for themselves, the others follow from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in printable)
        self.alphabet = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def ids_of(self, model: BPE, fragment: str) -> tuple[int, ...]:
        return tuple([self.numbers[token.id] for token in model.tokenize(fragment)])

    def encode_bytes(self, word: str) -> tuple[int, ...]:
        """Ids of a word that is spelled in the model's alphabet, fragment by fragment."""
        if self.inside.issuperset(zip(word, word[1:])):
            return self.ids_of(self.word_end, word)
        cuts = [i for i in range(1, len(word)) if (word[i - 1], word[i]) not in self.inside]
        middle = (self.middles[word[a:b]] for a, b in zip([0, *cuts], cuts))
        return (*chain.from_iterable(middle), *self.ids_of(self.word_end, word[cuts[-1]:]))

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a lower-case Latin word."""
        as_it_is = word.isascii() and word.isprintable()
        return self.encode_bytes(word if as_it_is else word.encode().decode("latin-1").translate(self.alphabet))

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if BEYOND_LATIN.search(text):
            words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
            return list(chain.from_iterable(self.spelled[word] for word, _ in words))
        return list(chain.from_iterable(map(self.words.__getitem__, self.find_words(text.lower()))))

    def decode(self, ids: list[int]) -> str:
        if self.tokenizer.decoder is None:  # then the library puts a space between tokens
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


CODECS: dict[str, Codec] = {}


def codec(digest: str, tokenizer_json: str) -> Codec:
    """One per Python worker and tokenizer.

    Every task brings its own copy of the JSON; finding the codec by digest saves comparing
    megabytes for each row."""
    if digest not in CODECS:
        CODECS[digest] = Codec(tokenizer_json)
    return CODECS[digest]


def digest_of(tokenizer_json: str) -> str:
    return sha256(tokenizer_json.encode()).hexdigest()


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON; it travels to the executors with the functions below."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``ids``, the token ids of each whole text.  Rows reach Python in small batches."""
    ship_package(documents.sparkSession)
    digest = digest_of(tokenizer_json)
    to_ids = F.udf(lambda text: codec(digest, tokenizer_json).encode(text), "array<int>", useArrow=False)
    to_ids = to_ids.asNondeterministic()  # or Spark runs it again for every later use of the ids
    return documents.withColumn("ids", to_ids(text_or_empty()))


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the text that the ids stand for."""
    ship_package(encoded.sparkSession)
    digest = digest_of(tokenizer_json)
    to_text = F.udf(lambda ids: codec(digest, tokenizer_json).decode(ids), "string", useArrow=False)
    return encoded.withColumn("decoded", to_text("ids"))
