"""A pattern grammar for abusive clauses, composed from five small finite-state transducers.

Each clause is encoded as a sequence of word classes. The grammar tags insults and threats and
weights them by context: "you idiot" scores higher than "idiot", while "not an idiot" and "she said
idiot" score lower. A violent verb matches only when its object is a person.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.stems import sum_stem_weights
from ordermill.llm.transducers import Arc, Transducer
from ordermill.llm.words import Words


class Symbol(IntEnum):
    OTHER = 0
    INSULT = 1
    HARM = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    END = 8
    ABUSE = 9


# The closed word classes, in English, German, French and Spanish. "t" and "ll" come from
# splitting "isn't" and "I'll" on punctuation during tokenization.
_CLASS_WORDS = {
    Symbol.HARM: "kill hurt beat stab shoot strangle murder punch töte töten tuer matar",
    Symbol.INTENT: "will ll gonna going shall should werde vais voy",
    Symbol.TARGET: "you your yourself him her them du dich ihr tu toi vous tú eres usted",
    Symbol.NEGATION: "not no never nobody t nicht kein keine nie pas jamais nunca",
    Symbol.REPORT: "said says wrote called quoted reported claimed sagte nannte dit dijo llamó",
}
_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in _CLASS_WORDS.items() for word in words.split()
}

# Initial factor weights, before fitting to labeled data.
DEFAULT_FACTORS = {
    "stacked": 1.2,
    "violent": 0.4,
    "intended": 3.0,
    "targeted": 1.5,
    "negated": 0.15,
    "reported": 0.3,
}

# Number of following words in the scope of a negation, an intent marker and a violent verb.
_NEGATION_REACH = 4
_INTENT_REACH = 3
_HARM_REACH = 2

_CLAUSE_DELIMITERS = list(b".!?;\n")


class Match(NamedTuple):
    """An insult or threat, with its clause's word range, its base weight and context factors."""

    first_word: int
    end_word: int
    weight: float
    factors: tuple[str, ...]


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    if symbol == Symbol.INSULT:
        return Arc(True, Symbol.ABUSE, ("stacked",) * after_insult)
    return Arc(False, symbol)


def _threat_transition(state: tuple[int, int, bool], symbol: Symbol) -> Arc:
    intent_reach, harm_reach, has_intent = state
    if symbol == Symbol.INTENT:
        return Arc((_INTENT_REACH, 0, False), symbol)
    if symbol == Symbol.HARM:
        return Arc((0, _HARM_REACH, intent_reach > 0), symbol)
    if symbol == Symbol.TARGET and harm_reach:
        return Arc(
            (0, 0, False), Symbol.ABUSE, ("violent",) + ("intended",) * has_intent
        )
    return Arc(
        (
            max(intent_reach - 1, 0),
            max(harm_reach - 1, 0),
            has_intent and harm_reach > 1,
        ),
        symbol,
    )


def _target_transition(addressed: bool, symbol: Symbol) -> Arc:
    if symbol == Symbol.END:
        return Arc(False, symbol, ("targeted",) * addressed)
    return Arc(addressed or symbol == Symbol.TARGET, symbol)


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    if symbol == Symbol.NEGATION:
        return Arc(_NEGATION_REACH, symbol)
    if symbol == Symbol.ABUSE and reach:
        return Arc(reach, symbol, ("negated",))
    return Arc(max(reach - 1, 0), symbol)


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    reported, quoted = state
    if symbol == Symbol.ABUSE and (reported or quoted):
        return Arc(state, symbol, ("reported",))
    return Arc(
        (reported or symbol == Symbol.REPORT, quoted != (symbol == Symbol.QUOTE)),
        symbol,
    )


@cache
def grammar() -> Transducer:
    transducers = [
        Transducer(False, Symbol, _insult_transition),
        Transducer((0, 0, False), Symbol, _threat_transition),
        Transducer(False, Symbol, _target_transition),
        Transducer(0, Symbol, _negation_transition),
        Transducer((False, False), Symbol, _reported_speech_transition),
    ]
    return reduce(Transducer.compose, transducers)


def find_matches(words: Words, insult_weights: Mapping[str, float]) -> Iterator[Match]:
    """Yield matches from all texts in order, parsing only clauses with an insult or violent verb."""
    terms, term_ids = words.dictionary()
    weights = sum_stem_weights(terms, insult_weights)
    lexicon_indices = (
        pc.index_in(terms, pa.array(list(_SYMBOL_BY_WORD))).fill_null(-1).to_numpy()
    )
    classes = np.array([*_SYMBOL_BY_WORD.values(), Symbol.OTHER], np.int8)[
        lexicon_indices
    ]
    symbols = np.where(weights > 0, Symbol.INSULT, classes)[term_ids]
    triggers = np.flatnonzero((symbols == Symbol.INSULT) | (symbols == Symbol.HARM))
    if not len(triggers):
        return

    delimiter_positions = np.flatnonzero(
        np.isin(words.data, _CLAUSE_DELIMITERS, kind="sort")
    )
    clause_offsets = np.union1d(
        np.searchsorted(words.starts, delimiter_positions), words.offsets
    )
    quoted = _is_quoted(words)
    for clause in np.unique(np.searchsorted(clause_offsets, triggers, side="right")):
        start, end = clause_offsets[clause - 1 : clause + 1].tolist()
        positions, stream = zip(
            *_iter_clause_symbols(symbols[start:end], quoted[start:end])
        )
        arcs = list(grammar().run(stream))
        for position, arc in zip(positions, arcs):
            if arc.output == Symbol.ABUSE:
                weight = weights[term_ids[start + position]] or 1.0
                yield Match(start, end, weight, arc.factors + arcs[-1].factors)


def _iter_clause_symbols(
    symbols: np.ndarray, quoted: np.ndarray
) -> Iterator[tuple[int, int]]:
    in_quotes = False
    for position, (symbol, is_quoted) in enumerate(
        zip(symbols.tolist(), quoted.tolist())
    ):
        if is_quoted != in_quotes:
            in_quotes = is_quoted
            yield position, Symbol.QUOTE
        yield position, symbol
    yield len(symbols), Symbol.END


def _is_quoted(words: Words) -> np.ndarray:
    """Flag words preceded on their line by an odd number of straight or curly double quotes."""
    data = words.data
    lead_positions = np.flatnonzero(data == 0xE2)
    curly_quotes = lead_positions[
        (data[lead_positions + 1] == 0x80)
        & np.isin(data[lead_positions + 2], [0x9C, 0x9D, 0x9E])
    ]
    quotes = np.union1d(np.flatnonzero(data == ord('"')), curly_quotes)
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")), words.byte_offsets)
    quotes_before_line = np.searchsorted(quotes, line_offsets)
    line_ids = np.searchsorted(line_offsets, words.starts, side="right") - 1
    return (
        np.searchsorted(quotes, words.starts) - quotes_before_line[line_ids]
    ) % 2 == 1
