"""Token ids from a file of the ``tokenizers`` library, inside a task."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chatweir.llm.arrays import to_list_array, lengths_to_offsets, split_words

_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 2_000_000


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON ``definition``, to be sent to tasks. No special tokens are added to a text.

    Set ``by_word`` only for a tokenizer that drops white space and never merges across it. Each
    distinct word is then tokenized once per task, which gives the same ids several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def read(cls, path: str | Path, by_word: bool = False) -> "TokenizerFile":
        """Read a local file."""
        return cls(Path(path).read_text("utf-8"), by_word)

    def load(self) -> Callable[[pa.Array], pa.ListArray]:
        """A function from texts to their ids."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            return _WordCache(tokenizer).encode
        return lambda texts: pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            pa.list_(pa.uint32()),
        )


class _WordCache:
    """The ids of the words seen so far. When there are too many, it starts again."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self.words) > _REMEMBERED_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
        words, offsets = split_words(texts)
        distinct = words.cast(pa.string()).dictionary_encode()
        places = self._places(distinct.dictionary)
        ids = self.ids.take(places).take(distinct.indices)
        return to_list_array(ids.flatten(), ids.offsets.to_numpy()[offsets])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct ``words`` are remembered, once the new ones are added. The smaller side is hashed."""
        found = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays(
            [self.ids, self._tokenize(new.to_numpy(zero_copy_only=False))]
        )
        return places

    def _tokenize(self, words: np.ndarray) -> pa.ListArray:
        ids, counts = [], [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            some = words[start : start + _WORDS_PER_CALL].tolist()
            encoding = self.tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(some))
            )
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(np.concatenate(counts)),
        )
