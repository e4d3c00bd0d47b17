"""A grammar that scores abusive language in a clause, composed of five weighted transducers.

Tokens are first mapped to symbols. Each path then matches one insult or one threat, and the later
transducers adjust its weight for its target, negation and reported speech:

    idiot                    1          I will kill the process     0
    you are an idiot         3          I will kill you             6
    you are not an idiot     0.3        I will never kill you       0.6
    she called me an idiot   0.25       "I will kill you", he said  1.5
    no, you idiot            3          I said I will kill you      6
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import ahocorasick

from quotelake.llm.spelling import normalize_unicode
from quotelake.llm.transducers import Arc, Scorer, Transducer, compose

# Input symbols that tokens are mapped to.
WORD = "word"
INSULT = "insult"
DOUBTFUL = "doubtful"
VIOLENCE = "violence"
INTENT = "intent"
PERSON = "person"
NEGATOR = "negator"
CONTRAST = "contrast"
SAYING = "saying"
QUOTE = "quote"
SPEAKER, PAUSE = "speaker", "pause"
# Output symbols that the transducers emit in place of a path's matched token.
_NAME_CALLING = "name-calling"
_THREAT = "threat"
_ABUSE = "abuse"

# Cue words in English, German, French and Spanish.
CUES = {
    INSULT: """asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash worthless
        abschaum arschloch dummkopf trottel  abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil""",
    VIOLENCE: """beat hurt kill murder punch shoot stab strangle  töten umbringen verprügeln
        frapper tuer  golpear matar""",
    INTENT: "going gonna i'll shall should we'll will  werde werden  allons vais  vamos voy",
    PERSON: "you you're your yours yourself  dich dir du euch  te toi tu vous  eres tú usted",
    NEGATOR: """aren't didn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie  jamais pas  jamás nunca""",
    CONTRAST: "but  aber sondern  mais  pero sino",
    SPEAKER: "i i've we we've  ich wir  avons j'ai",
    SAYING: """called claimed quoted said says shouted told wrote  nannte sagte schrieb
        dit écrit traité  dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", :",
}
STEM_LENGTHS = range(4, 9)

_DOUBTFUL_WEIGHT = 0.5
_THREAT_WEIGHT = 2.0
_WITHOUT_INTENT = 0.25
_AIMED, _NEGATED, _REPORTED = 3.0, 0.1, 0.25
# Window sizes in words: each cue's forward scope, and the maximum distance from match to target.
_INTENT_REACH = 4
_PERSON_REACH = 4
_NEGATION_REACH = 3
_OBJECT_REACH = 3

_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)*|["“”„«»]""")
_TOKEN_OR_PAUSE = re.compile(f"{_TOKEN.pattern}|[,:]")
# A clause continues past punctuation that ends a quotation, since the attribution may follow it.
_CLAUSE = re.compile(r"""(?:[^.!?;\n]++|[.!?]["”“»])++""")


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and quotation marks."""
    return _TOKEN.findall(_normalize(text))


def _normalize(text: str) -> str:
    return normalize_unicode(text).lower().replace("’", "'")


def _insult_arcs(picked: bool, symbol: str) -> Iterator[Arc]:
    """Match at most one insult per path."""
    yield Arc(picked, symbol)
    if symbol in (INSULT, DOUBTFUL) and not picked:
        yield Arc(True, _NAME_CALLING, 1.0 if symbol == INSULT else _DOUBTFUL_WEIGHT)


def _threat_arcs(intent: int | None, symbol: str) -> Iterator[Arc]:
    """Match a violent word unless an insult is matched. The state is ``None`` after either."""
    if intent is None:
        if symbol != _NAME_CALLING:
            yield Arc(None, symbol)
    elif symbol == _NAME_CALLING:
        yield Arc(None, symbol)
    else:
        yield Arc(_INTENT_REACH if symbol == INTENT else max(intent - 1, 0), symbol)
        if symbol == VIOLENCE:
            yield Arc(
                None, _THREAT, _THREAT_WEIGHT * (1.0 if intent else _WITHOUT_INTENT)
            )


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Upweight a match near a person. The state is (match awaiting a target, remaining window)."""
    pending_match, reach = state
    if symbol in (_NAME_CALLING, _THREAT):
        yield (
            Arc((None, 0), _ABUSE, _AIMED)
            if reach
            else Arc((symbol, _OBJECT_REACH), _ABUSE)
        )
    elif symbol == PERSON and pending_match is None:
        yield Arc((None, _PERSON_REACH), symbol)
    elif symbol == PERSON and reach:
        yield Arc((None, 0), symbol, _AIMED)
    else:
        yield Arc((pending_match, max(reach - 1, 0)), symbol)


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Downweight a match within a negator's scope. A contrast or a pause ends the scope."""
    next_reach = {NEGATOR: _NEGATION_REACH, CONTRAST: 0, PAUSE: 0}.get(
        symbol, max(reach - 1, 0)
    )
    yield Arc(next_reach, symbol, _NEGATED if symbol == _ABUSE and reach else 1.0)


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Downweight a match after a reporting verb, or inside a quotation followed by one.

    First-person attribution, as in "I said", does not count as reported speech.
    """
    if voice == "speaker":
        yield from (
            [Arc("own", symbol)]
            if symbol == SAYING
            else _reported_speech_arcs("own", symbol)
        )
    elif (voice, symbol) == ("own", SPEAKER):
        yield Arc("speaker", symbol)
    elif symbol == SAYING:
        yield Arc("reported", symbol, _REPORTED if voice == "unattributed" else 1.0)
    elif symbol == _ABUSE and voice != "own":
        yield (
            Arc(voice, symbol, _REPORTED)
            if voice == "reported"
            else Arc("unattributed", symbol)
        )
    elif symbol == QUOTE:
        yield Arc({"own": "quoted", "quoted": "own"}.get(voice, voice), symbol)
    else:
        yield Arc("own" if (symbol, voice) == (CONTRAST, "reported") else voice, symbol)


def compile_grammar() -> Scorer:
    """Compose the five transducers. A path must contain a match, and a threat must have a target."""
    transducers = [
        Transducer(False, _insult_arcs),
        Transducer(0, _threat_arcs, lambda intent: float(intent is None)).passing(
            PAUSE
        ),
        Transducer(
            (None, 0), _target_arcs, lambda state: float(state[0] != _THREAT)
        ).passing(PAUSE),
        Transducer(0, _negation_arcs),
        Transducer("own", _reported_speech_arcs),
    ]
    return Scorer(reduce(compose, transducers), [WORD, DOUBTFUL, *CUES])


class AbuseScorer:
    """Scores text for abuse by summing the weights of its clauses.

    ``terms`` maps additional words to ``INSULT`` or ``DOUBTFUL``. A term ending in ``*`` is a stem.
    """

    def __init__(self, terms: Mapping[str, str] | None = None):
        cues = {
            word: symbol for symbol, words in CUES.items() for word in words.split()
        }
        self._symbols = {**(terms or {}), **cues}
        self._grammar = compile_grammar()
        self._triggers = ahocorasick.Automaton()
        for term, symbol in self._symbols.items():
            if symbol in (INSULT, DOUBTFUL, VIOLENCE):
                self._triggers.add_word(term.rstrip("*"), True)
        self._triggers.make_automaton()
        self._stem_starts = {
            term[: STEM_LENGTHS[0]] for term in self._symbols if "*" in term
        }

    def weigh(self, text: str) -> float:
        """Return the abuse score. Clauses without a trigger term score zero and are skipped."""
        text = _normalize(text)
        clauses = (
            filter(self._may_match, _CLAUSE.findall(text))
            if self._may_match(text)
            else ()
        )
        symbol_sequences = (
            self._read(_TOKEN_OR_PAUSE.findall(clause)) for clause in clauses
        )
        return sum(map(self._grammar.weigh, symbol_sequences), 0.0)

    def _may_match(self, text: str) -> bool:
        return any(self._triggers.iter(text))

    def _read(self, tokens: Iterable[str]) -> Iterator[str]:
        """Map each token to its symbol, falling back to the longest matching stem."""
        for token in tokens:
            symbol = self._symbols.get(token)
            if symbol is None and token[: STEM_LENGTHS[0]] in self._stem_starts:
                stems = [f"{token[:length]}*" for length in reversed(STEM_LENGTHS)]
                symbol = next(filter(None, map(self._symbols.get, stems)), None)
            yield symbol or WORD
