"""A grammar for abusive clauses, composed of five weighted finite-state transducers over word classes.

The first two detect insults and threats. The other three weight each attack by its target, negation and reported
speech. Every accepting path contains exactly one attack, so a clause gets the weight of its highest-scoring attack.
"""

from collections.abc import Iterator
from functools import reduce

from daybook.llm.transducers import Arc, Transducer

WORD = "word"
FILLER = "filler"
INSULT = "insult"
HARM = "harm"
QUOTE = "quote"
OTHER_INSULT = "other insult"
ABUSE = "abuse"
THREAT = "threat"

# English lexicon for each word class. Words are split on apostrophes, hence entries such as "t", "ll" and "re".
WORD_CLASSES = {
    INSULT: "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile moron morons scumbag stupid",
    HARM: "beat burn destroy die hurt kill murder punch shoot stab strangle suffer",
    "intent": "will ll shall gonna going should must deserve deserves hope",
    "target": "you your yourself yourselves u he him she her they them",
    "intensifier": "absolute bloody complete damn fucking such total utter",
    "negator": "not no never t nobody hardly neither nor",
    "reporter": "said says wrote writes told called calls claimed shouted quoted according",
    FILLER: "a an the all am are is was were be re s m so very really just ever to go think",
    QUOTE: '" “ ” « »',
}
_SYMBOLS = (WORD, OTHER_INSULT, ABUSE, THREAT, *WORD_CLASSES)


def build_clause_grammar() -> Transducer:
    """Build a transducer that reads a clause's word classes and scores how likely the clause is to be an attack."""
    stages = [
        Transducer.of("calm", _SYMBOLS, _insult_arcs),
        Transducer.of("command", _SYMBOLS, _threat_arcs),
        Transducer.of((None, "unaimed"), _SYMBOLS, _target, _target_weight),
        Transducer.of(False, _SYMBOLS, _negation_arcs),
        Transducer.of("own", _SYMBOLS, _reported_speech_arcs),
    ]
    return reduce(Transducer.then, stages)


def _insult_arcs(tone: str, symbol: str) -> Iterator[Arc]:
    """Tag insults as abuse, with a higher weight right after an intensifier or anywhere after another insult."""
    if symbol == INSULT:
        yield "heated", ABUSE, 0.75 if tone == "calm" else 1.0
    elif symbol == OTHER_INSULT:
        yield "heated", FILLER, 1.0
    elif symbol == "intensifier":
        yield "intensified" if tone == "calm" else tone, FILLER, 1.0
    else:
        yield (
            "calm" if tone == "intensified" and symbol != FILLER else tone
        ), symbol, 1.0


def _threat_arcs(mood: str, symbol: str) -> Iterator[Arc]:
    """Tag a harm verb as a threat if it follows an intent word or is imperative, otherwise as an ordinary word."""
    if symbol == HARM and mood != "statement":
        yield "statement", THREAT, 1.0 if mood == "intent" else 0.8
    elif symbol == "intent":
        yield "intent", FILLER, 1.0
    elif symbol in (FILLER, "negator", QUOTE) or (symbol, mood) == ("target", "intent"):
        yield mood, symbol, 1.0
    else:
        yield "statement", WORD if symbol == HARM else symbol, 1.0


def _target(state: tuple[str | None, str], symbol: str) -> Iterator[Arc]:
    """Allow one attack per path, marking it as targeted if no ordinary word separates it from a target word."""
    attack, target_status = state
    if symbol in (ABUSE, THREAT):
        if attack is None:
            yield (symbol, "aimed" if target_status == "aimed" else "open"), symbol, 1.0
    elif symbol in ("target", WORD) and (attack is None or target_status == "open"):
        yield (attack, "aimed" if symbol == "target" else "unaimed"), symbol, 1.0
    else:
        yield state, symbol, 1.0


def _target_weight(state: tuple[str | None, str]) -> float:
    """Return a state's final weight. Untargeted abuse still counts, but untargeted threats ("kill a process") don't."""
    attack, target_status = state
    if attack is not None and target_status == "aimed":
        return 0.95
    return 0.8 if attack == ABUSE else 0.0


def _negation_arcs(negated: bool, symbol: str) -> Iterator[Arc]:
    """Down-weight negated attacks. The negation scope ends at the next ordinary word."""
    if symbol in (ABUSE, THREAT):
        yield False, symbol, 0.1 if negated else 1.0
    else:
        yield symbol == "negator" or (negated and symbol != WORD), symbol, 1.0


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Down-weight attacks that are quoted or follow a reporting verb, as they are probably not the author's own."""
    if symbol in (ABUSE, THREAT):
        yield voice, symbol, {"own": 1.0, "quoted": 0.45, "reported": 0.25}[voice]
    elif symbol == QUOTE and voice != "reported":
        yield "quoted" if voice == "own" else "own", symbol, 1.0
    else:
        yield "reported" if symbol == "reporter" else voice, symbol, 1.0
