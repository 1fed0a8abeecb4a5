"""Encoding texts with a ``tokenizers`` vocabulary."""

import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm.batches import map_texts, pack, unpack

_WORD_CACHE_SIZE = 1_000_000
_WORD_BATCH_SIZE = 256
_BYTE_LEVEL_SPACE = "Ġ"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, and the id that ends each document.

    With ``by_word``, texts are cut where white space begins and between a letter and punctuation,
    and each distinct word is encoded once per task. That gives the same ids several times faster
    for BPE that splits text as GPT-2 or CLIP do. Turn it off for other tokenizers.
    """

    definition: str
    end_id: int
    by_word: bool = True

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer file where the application starts, by default from ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)


def tokenize(
    documents: DataFrame, vocabulary: Vocabulary, id_bytes: int = 4
) -> DataFrame:
    """``(doc_id, ids)`` for every row. A null or empty text has only the end id.

    The ids are little-endian unsigned integers in a binary column. One that needs more than
    ``id_bytes`` bytes raises an error.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary.definition)
    encoder = _CachingEncoder(shared, vocabulary.end_id, vocabulary.by_word, id_bytes)
    ids = map_texts(col("text"), encoder, "binary")
    return documents.select("doc_id", ids.alias("ids", metadata={"id_bytes": id_bytes}))


def get_id_dtype(tokenized: DataFrame) -> np.dtype:
    """The type of the numbers in a table's ``ids``: 32 bits, unless noted otherwise."""
    return np.dtype(f"<u{tokenized.schema['ids'].metadata.get('id_bytes', 4)}")


class _CachingEncoder:
    """Encodes slices of texts, remembering the ids of the words that its task has met."""

    def __init__(
        self, definition: Broadcast, end_id: int, by_word: bool, id_bytes: int
    ):
        self._definition = definition
        self._end_id = end_id
        self._by_word = by_word
        self._id_type = f"uint{8 * id_bytes}"
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = unpack(texts)
        cuts = np.zeros(len(data) + 1, dtype=bool)
        if self._by_word:
            cuts[1:-1] = self._cut_between.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
        cuts[text_offsets] = True
        word_offsets = np.flatnonzero(cuts)
        words = pack(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        bounds = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        ids = encoded.flatten().cast(self._id_type).to_numpy()
        return pack(
            np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition.value)

    @cached_property
    def _running_tokenizer(self) -> Tokenizer:
        """For joined words. Byte-level BPE goes without its split pattern, the costliest step."""
        if not isinstance(self._tokenizer.pre_tokenizer, ByteLevel):
            return self._tokenizer
        unsplit = Tokenizer.from_str(self._definition.value)
        unsplit.pre_tokenizer.use_regex = False
        return unsplit

    @cached_property
    def _cut_between(self) -> np.ndarray:
        """For each pair of bytes, whether a text may be cut between them."""
        special = "".join(map(str, self._tokenizer.get_added_tokens_decoder().values()))
        marks = "".join(mark for mark in string.punctuation if mark not in special)
        visible = string.ascii_letters + string.digits + string.punctuation
        allowed = np.zeros((256, 256), dtype=bool)
        allowed[np.ix_(list(visible.encode()), list(b" \n"))] = True
        allowed[np.ix_(list(string.ascii_letters.encode()), list(marks.encode()))] = (
            True
        )
        # Bytes that end some character beyond ASCII, but no kind of space.
        spaces = {
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        }
        allowed[np.ix_(sorted(set(range(0x80, 0xC0)) - spaces), list(b" \n"))] = True
        return allowed.ravel()

    @cached_property
    def _word_edges(self) -> np.ndarray:
        """For each id, whether its token opens a word, and whether it closes one."""
        suffix = self._tokenizer.model.end_of_word_suffix
        edges = np.zeros((2, self._tokenizer.get_vocab_size()), dtype=bool)
        vocabulary = self._tokenizer.get_vocab()
        tokens = pa.array(list(vocabulary))
        ids = list(vocabulary.values())
        edges[0, ids] = pc.starts_with(tokens, _BYTE_LEVEL_SPACE)
        edges[1, ids] = pc.ends_with(tokens, suffix) if suffix else False
        return edges

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE or not self._by_word:
            self._forget()
        # Looking the remembered words up among the new ones keeps the hash table small.
        wanted_at = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[wanted_at.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted_at.is_valid()
        )
        unseen = np.flatnonzero(places < 0)
        plain = (
            np.array(pc.match_substring_regex(words.take(unseen), r"^ \pL+$"))
            & self._by_word
        )
        groups = unseen[plain], unseen[~plain]
        places[np.concatenate(groups)] = len(self._words) + np.arange(len(unseen))

        plain_words, others = map(words.take, groups)
        self._words = pa.concat_arrays([self._words, plain_words, others])
        found = [
            self._encode_joined(plain_words),
            self._encode_each(others, self._tokenizer),
        ]
        self._ids = pa.concat_arrays([self._ids, *found])
        return self._ids.take(places)

    def _encode_each(self, texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        lots = map(
            list, batched(texts.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE)
        )
        encode = tokenizer.encode_batch_fast
        ids = [
            each.ids for lot in lots for each in encode(lot, add_special_tokens=False)
        ]
        return pa.array(ids, self._ids.type)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words of a space and letters as running text, at a fraction of the cost.

        If the tokens part at every word's edge, no merge crossed one, so each has its own ids.
        """
        lots = batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE)
        texts = pa.array(map("".join, lots), pa.string())
        ids = self._encode_each(texts, self._running_tokenizer).flatten()
        if len(ids):
            opens, closes = self._word_edges[:, ids.to_numpy()]
            starts = np.flatnonzero(opens | np.roll(closes, 1))
            if len(starts) == len(words):
                return pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)
        return self._encode_each(words, self._tokenizer)
