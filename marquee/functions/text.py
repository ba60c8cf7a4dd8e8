"""Column expressions and vectorised UDFs of the mixed Russian-English analyzer.

Tokenising, lower-casing and stop word removal are built-in expressions (JVM-side, inside
whole-stage code generation). Only stemming runs in Python, as Arrow-batched pandas UDFs
that stem each distinct token of a batch once and memoise results per worker.
"""

from __future__ import annotations

import re
import sys
import types

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.porter import porter_stem
from marquee.functions.russian import russian_stem
from marquee.functions.stopwords import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS

# A token: a run of letters, marks, decimal digits (not signs such as ½ or ²) and '_', extended across one apostrophe, full stop
# or colon between letters, or one full stop, comma, apostrophe or semicolon between digits.
TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{Nd}_]++(?:(?:(?<=\p{L})['’.:](?=\p{L})|(?<=\p{Nd})[.,;'’](?=\p{Nd}))"
    r"[\p{L}\p{M}\p{Nd}_]++)*+"
)
# Longer tokens are cut into pieces of this many characters, each a token of its own.
MAX_TOKEN_LENGTH = 255
# A trailing possessive: apostrophe (', ’ or fullwidth ＇) then s.
POSSESSIVE = re.compile(r"['’＇][sS]$")
POSSESSIVE_JAVA = r"['’＇][sS]$"

_RUSSIAN_STOP = frozenset(RUSSIAN_STOP_WORDS)


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` in order, long tokens cut into pieces."""
    found = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    size = F.lit(MAX_TOKEN_LENGTH)

    def pieces(tok: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.floor((F.length(tok) - 1) / size).cast("int")),
            lambda i: F.substring(tok, i * size + 1, MAX_TOKEN_LENGTH))

    return F.flatten(F.transform(found, pieces))


def is_english_stop(token: Column) -> Column:
    return token.isin(*ENGLISH_STOP_WORDS)


def is_russian_stop(token: Column) -> Column:
    return token.isin(*RUSSIAN_STOP_WORDS)


def strip_possessive(token: Column) -> Column:
    return F.regexp_replace(token, POSSESSIVE_JAVA, "")


# Per-worker memo of stems: a reused Python worker serves many tasks, and vocabularies
# repeat. The memo lives in a module registered at run time, because this module's own
# globals are rebuilt for every task when its code travels with the task.
_MEMO_LIMIT = 1 << 18
_MEMO_MODULE = "marquee_stem_memo"


def _worker_memo(name: str) -> dict:
    holder = sys.modules.get(_MEMO_MODULE)
    if holder is None:
        holder = types.ModuleType(_MEMO_MODULE)
        holder.tables = {}
        sys.modules[_MEMO_MODULE] = holder
    return holder.tables.setdefault(name, {})


def _per_distinct(values: pd.Series, fn) -> pd.Series:
    """Apply ``fn`` once per distinct non-null value of the batch (memoised across batches)."""
    memo = _worker_memo(fn.__name__)
    if len(memo) > _MEMO_LIMIT:
        memo.clear()
    mapping = {}
    for u in pd.unique(values):
        if u is None:
            continue
        out = memo.get(u)
        if out is None and u not in memo:
            out = fn(u)
            memo[u] = out
        mapping[u] = out
    return values.map(mapping)


@F.pandas_udf(T.StringType())
def porter_udf(values: pd.Series) -> pd.Series:
    return _per_distinct(values, porter_stem)


@F.pandas_udf(T.StringType())
def russian_stem_udf(values: pd.Series) -> pd.Series:
    return _per_distinct(values, russian_stem)


def analyze_after_english_stop(token: str) -> str | None:
    """Porter stem, possessive removal, Russian stop test and Russian stem, in that order.

    Returns None when the token is a Russian stop word at that point.
    """
    t = POSSESSIVE.sub("", porter_stem(token))
    if t in _RUSSIAN_STOP:
        return None
    return russian_stem(t)


@F.pandas_udf(T.StringType())
def _analyze_tail(values: pd.Series) -> pd.Series:
    return _per_distinct(values, analyze_after_english_stop)


# The Python part of the analyzer; null marks a token removed as a Russian stop word.
# Marked non-deterministic only so that the optimizer never copies the call into the
# filter that drops those nulls, which would run the stemmers twice per token.
analyze_tail_udf = _analyze_tail.asNondeterministic()


_POSTINGS = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("positions", T.ArrayType(T.IntegerType()))]))


@F.arrow_udf(_POSTINGS)
def postings_udf(forms: pa.Array, positions: pa.Array) -> pa.Array:
    """Terms of each row's tokens, with their ascending positions.

    ``forms`` holds lower-cased tokens without English stop words, ``positions`` where each stands.
    """
    sizes = pc.fill_null(pc.list_value_length(forms), 0).to_numpy(zero_copy_only=False)
    tokens_, at = forms.flatten().dictionary_encode(), positions.flatten().to_numpy(zero_copy_only=False)
    stems = _per_distinct(pd.Series(tokens_.dictionary.to_pylist(), dtype=object), analyze_after_english_stop)
    # Numbers for the terms; -1 marks a token removed as a Russian stop word.
    numbers, terms = pd.factorize(stems)
    term = numbers[tokens_.indices.to_numpy(zero_copy_only=False)] if len(numbers) else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((at, term, row))
    order = order[term[order] >= 0]
    row, term, at = row[order], term[order], at[order]
    starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
    found = pa.StructArray.from_arrays(
        [pa.array(terms, pa.string()).take(pa.array(term[starts])),
         pa.ListArray.from_arrays(pa.array(np.append(starts, len(at)), pa.int32()), pa.array(at, pa.int32()))], ["term", "positions"])
    ends = np.cumsum(np.bincount(row[starts], minlength=len(sizes)))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), found)


# Ship the analyzer's Python code with the UDFs themselves, so executors need no installed
# copy of this package.
for _name in ("marquee.functions.porter", "marquee.functions.russian",
              "marquee.functions.stopwords", __name__):
    cloudpickle.register_pickle_by_value(sys.modules[_name])
