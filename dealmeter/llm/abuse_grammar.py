"""A pattern grammar for detecting abusive clauses, composed of five weighted transducers.

The input is a clause encoded as a sequence of word classes. The insult and threat transducers can
each tag one word. The target transducer accepts paths with exactly one tag and weights them by
target. The last two down-weight tags that are negated or in reported speech. A clause's score is
the sum of its path weights, where a single untargeted insult scores 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce

from dealmeter.llm.transducers import Arc, Transducer

# English seed lexicon by class. More insults and slights, in any language, come from labelled data.
WORD_CLASSES = {
    "insult": """asshole assholes bastard bastards bitch cretin disgusting dumb dumbass idiot
        idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid
        vermin worthless""",
    "slight": """clown clowns coward creep filth fool fools freak garbage liar pig trash ugly
        useless""",
    "harm": "beat destroy hang hurt kill murder punch shoot slap stab strangle torture",
    "intent": "going gonna i'd i'll let's shall should want wanna we'll will",
    "addressee": "u you you'll you're you've your yourself yourselves",
    "bystander": "he he's her him people she she's them they they're",
    "negation": """ain't aren't cannot can't didn't don't isn't never nobody not wasn't won't
        wouldn't""",
    "report": "alleged called calls claimed claims quoted reported said says shouted wrote yelled",
    "quote": '" “ ” « »',
}
CLASSES = (*WORD_CLASSES, "word")
SYMBOLS = (*CLASSES, "abuse", "menace", "attack")

INSULT_WEIGHTS = {"insult": 1.0, "slight": 0.6}
INTENDED_HARM, BARE_HARM = 2.0, 0.25
TARGET_WEIGHTS = {"addressee": 4.0, "bystander": 2.0}
NEGATED, REPORTED = 0.05, 0.1
# Maximum distance in tokens at which an intent, target or negation affects a tagged word.
SCOPE_WINDOW = 4
STEM_LENGTHS = range(4, 9)

_CLAUSE_END = re.compile(r"[.!?;\n]+|\bbut\b")
_TOKEN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|["“”«»]""")


def build_abuse_grammar() -> Transducer:
    """Compose the grammar into one transducer over ``CLASSES``."""
    cascade = [
        Transducer.build(CLASSES, "seeking", _insult_arcs),
        Transducer.build(SYMBOLS, 0, _threat_arcs),
        Transducer.build(
            SYMBOLS, ("before", None, 0), _target_arcs, _is_final_target_state
        ),
        Transducer.build(SYMBOLS, 0, _negation_arcs),
        Transducer.build(SYMBOLS, "own", _reported_speech_arcs),
    ]
    return reduce(Transducer.then, cascade)


def _insult_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Pass symbols through, optionally tagging one insulting word as ``abuse``."""
    yield symbol, 1.0, state
    if state == "seeking" and symbol in INSULT_WEIGHTS:
        yield "abuse", INSULT_WEIGHTS[symbol], "marked"


def _threat_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Pass symbols through, optionally tagging a harm verb as ``menace``.

    The state, ``reach``, is the number of tokens left in the scope of the last intent word.
    """
    yield symbol, 1.0, SCOPE_WINDOW if symbol == "intent" else max(0, reach - 1)
    if symbol == "harm":
        yield "menace", INTENDED_HARM if reach else BARE_HARM, 0


def _target_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
    """Rewrite the single tag as ``attack`` and weight it by its target.

    ``abuse`` targets a person mentioned shortly before it, otherwise one shortly after it, or has
    no target. A ``menace`` is accepted only if a target follows it.
    """
    phase, target, reach = state
    resolved_state = ("aimed", None, 0)
    if symbol in ("abuse", "menace"):
        if phase == "before" and symbol == "abuse" and target:
            yield "attack", TARGET_WEIGHTS[target], resolved_state
        elif phase == "before":
            yield "attack", 1.0, (symbol, None, SCOPE_WINDOW // 2)
    elif phase == "aimed":
        yield symbol, 1.0, resolved_state
    elif symbol in TARGET_WEIGHTS and phase == "before":
        yield symbol, 1.0, (phase, symbol, SCOPE_WINDOW)
    elif symbol in TARGET_WEIGHTS:
        yield symbol, TARGET_WEIGHTS[symbol], resolved_state
    elif reach > 1:
        yield symbol, 1.0, (phase, target, reach - 1)
    elif phase == "before":
        yield symbol, 1.0, (phase, None, 0)
    elif phase == "abuse":
        yield symbol, 1.0, resolved_state


def _is_final_target_state(state: tuple) -> bool:
    return state[0] in ("aimed", "abuse")


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Down-weight an attack in the scope of a negation. A second negation cancels the first."""
    if symbol == "negation":
        yield symbol, 1.0, 0 if reach else SCOPE_WINDOW
    else:
        yield symbol, NEGATED if reach and symbol == "attack" else 1.0, max(
            0, reach - 1
        )


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Down-weight an attack that follows a reporting verb or is inside quotation marks."""
    if symbol == "quote":
        yield symbol, 1.0, "own" if voice == "quoted" else "quoted"
    elif symbol == "report" and voice == "own":
        yield symbol, 1.0, "reported"
    else:
        yield symbol, REPORTED if voice != "own" and symbol == "attack" else 1.0, voice


def normalise(text: bytes) -> str:
    """Decode and lowercase the text, replacing curly apostrophes with ASCII ones."""
    return text.decode(errors="replace").lower().replace("’", "'")


def tokens(text: str) -> list[str]:
    """Split normalised text into word and quotation mark tokens."""
    return _TOKEN.findall(text)


def get_lexicon_terms(word: str) -> list[str]:
    """Return a word's lexicon lookup terms: the word itself, then its prefixes as ``stem-``."""
    return [
        word,
        *(word[:length] + "-" for length in STEM_LENGTHS if length < len(word)),
    ]


class ClauseScorer:
    """Scores text with the grammar, using the seed lexicon and learned term classes."""

    def __init__(self, grammar: Transducer, learned_classes: Mapping[str, str]) -> None:
        seed_classes = {
            word: name for name, words in WORD_CLASSES.items() for word in words.split()
        }
        fixed_classes = {
            word: name for word, name in seed_classes.items() if name != "slight"
        }
        self._grammar = grammar
        self._classes = {**seed_classes, **learned_classes, **fixed_classes}
        self._heads = {term[: STEM_LENGTHS.start] for term in self._classes}

    def __call__(self, text: bytes) -> tuple[int, int, float, str | None]:
        """Return the token count, matched clause count, total score and top-scoring clause."""
        normalized = normalise(text)
        words = tokens(normalized)
        candidates = (
            word for word in set(words) if word[: STEM_LENGTHS.start] in self._heads
        )
        classes = {word: self._classify(word) for word in candidates}
        trigger_words = {
            word for word, name in classes.items() if name in ("harm", *INSULT_WEIGHTS)
        }
        matches = []
        for clause in _CLAUSE_END.split(normalized) if trigger_words else ():
            clause_words = tokens(clause)
            if not trigger_words.isdisjoint(clause_words):
                score = self._grammar.weigh(
                    classes.get(word, "word") for word in clause_words
                )
                if score:
                    matches.append((score, clause.strip()))
        _, top_clause = max(matches, default=(0.0, None))
        return len(words), len(matches), sum(score for score, _ in matches), top_clause

    def _classify(self, word: str) -> str:
        return next(
            (
                self._classes[term]
                for term in get_lexicon_terms(word)
                if term in self._classes
            ),
            "word",
        )
