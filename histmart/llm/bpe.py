"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Texts are split into pre-tokens (roughly words), which are deduplicated within each batch. Merges
are applied once per distinct pre-token using the segment trees in ``merge_tree``, and the resulting
token ids are reassembled in the original text order.
"""

import json
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from histmart.llm.arrays import (
    binary_array,
    flatten_texts,
    list_array,
    sizes_to_offsets,
)
from histmart.llm.columns import map_texts, quoted_col
from histmart.llm.merge_tree import MergeTable

# Byte-level BPE pre-tokens: English contractions; runs of letters, digits or symbols with an
# optional leading space; and whitespace.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNASSIGNED = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"

# Vocabulary files store printable bytes as is and map the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_TO_BYTE = {0x100 + i: byte for i, byte in enumerate(_UNPRINTABLE)}

# Larger than the default batch size, because bigger batches deduplicate more pre-tokens.
_BATCH_BYTES = 2 * 2**20

_IDS = pa.field("ids", pa.list_(pa.int32()))
_DECODED = pa.field("decoded", pa.string())


@dataclass(frozen=True)
class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary.

    Attributes:
        tokens: Token bytes, indexed by token id.
        byte_ids: Single-byte token ids, indexed by byte value.
        added: Ids of the added tokens, which encode as one token wherever they occur in a text.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a codec from a ``tokenizers`` JSON file. The file is only read on the driver."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        ids = {token.translate(_TO_BYTE): id_ for token, id_ in vocabulary.items()}
        id_to_bytes = {
            id_: token.encode("latin-1", "replace") for token, id_ in ids.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in added.items()}

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = MergeTable(
            pd.Index(
                [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64
            ),
            np.array([vocabulary[a + b] for a, b in pairs], np.int64),
        )
        tokens = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        return cls(
            tokens, np.array([ids[chr(byte)] for byte in range(256)]), merges, added
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        has_unassigned_chars = pc.match_substring_regex(texts, _UNASSIGNED).to_pylist()
        pretokens = [*map(self._split, texts.to_pylist(), has_unassigned_chars)]
        dict_array = pa.array(
            [*self.added, *chain(*pretokens)], pa.string()
        ).dictionary_encode()

        data, offsets = flatten_texts(dict_array.dictionary[len(self.added) :])
        added_ids = pa.array([[id_] for id_ in self.added.values()], _IDS.type)
        merged_ids = list_array(*self.merges.apply(self.byte_ids[data], offsets))
        ids = pa.concat_arrays([added_ids, merged_ids]).take(
            dict_array.indices[len(self.added) :]
        )
        return list_array(
            ids.values, ids.offsets.to_numpy()[sizes_to_offsets([*map(len, pretokens)])]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        data, offsets = flatten_texts(
            self.tokens.take(pc.if_else(in_vocab, flat_ids, None)).fill_null(b"")
        )
        token_counts = ids.value_lengths().fill_null(0).to_numpy()
        texts = binary_array(data, offsets[sizes_to_offsets(token_counts)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _split(self, text: str, has_unassigned_chars: bool) -> list[str]:
        split = (
            _split_with_unassigned_chars
            if has_unassigned_chars
            else regex.compile(_PRETOKENIZE_PATTERN).findall
        )
        added_in_text = sorted(
            (token for token in self.added if token in text), key=len, reverse=True
        )
        if not added_in_text:
            return split(text)
        parts = regex.split(f"({'|'.join(map(regex.escape, added_in_text))})", text)
        return [
            *chain(*([part] if i % 2 else split(part) for i, part in enumerate(parts)))
        ]


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's untruncated token ids (empty for a null text).

    No special tokens are inserted, but any that appear in the text are encoded as such.
    """
    return map_texts(
        docs, text, lambda t: [codec.encode(t)], pa.schema([_IDS]), _BATCH_BYTES
    )


def decode_ids(df: DataFrame, codec: BytePairCodec, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column, keeping special tokens. Null decodes to ''."""

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn(_DECODED.name, decode_udf(quoted_col(ids_col)))


def round_trip(docs: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single UDF."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_texts(
        docs, text, encode_and_decode, pa.schema([_IDS, _DECODED]), _BATCH_BYTES
    )


def _split_with_unassigned_chars(text: str) -> list[str]:
    """Pre-tokenize text with newer Unicode characters, which regex engines classify differently."""
    pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pretokens]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalizer or affixes"
        )
