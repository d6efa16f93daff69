"""A weighted finite-state grammar for detecting insults and threats.

A lexicon maps each token to a symbol. Small transducers for threats, insults, their targets, negation and reported
speech each rewrite those symbols, and are composed into a single transducer. It emits a category for each match, on an
arc weighted by that category's severity::

    you are an idiot                    aimed       the addressee is the insult's subject
    what an idiot                       insult
    take your trash out                             the noun follows a possessive
    I will kill you                     threat      the speaker intends harm, and the addressee is its object
    that climb will kill you            warning
    I will beat the record with you                 the object is not the addressee
    I will not let anyone hurt you      negated     the negation governs the intent
    he called you an idiot              reported
    I said you are an idiot             aimed       the speaker's own words are not reported speech
"""

import re
from collections.abc import Callable, Hashable, Mapping
from functools import reduce

# The words that map to each symbol, in English, German, French and Spanish.
LEXICON = {
    # Insulting nouns and adjectives.
    "slur": """asshole bastard bitch clown cretin idiot idiots imbecile jerk loser losers moron morons scum scumbag
        trash abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile salaud cabrón gilipollas
        idiota imbécil""",
    "slight": "disgusting dumb pathetic stupid worthless estúpido",
    # Words that are only insults when targeted. Labelled data may reclassify a `slur` or `slight` as `mild`.
    "mild": "dog pig rat snake",
    "harm": """beat destroy hurt kill murder punch shoot stab strangle erschießen töten umbringen frapper tuer golpear
        matar""",
    "intent": "'ll going gonna shall will werden wird va",
    # First-person verbs of intent, whose conjugation implies that the speaker is the subject.
    "own_intent": "werde allons vais vamos voy",
    "speaker": "i we ich wir j je nous nosotros yo",
    "you": "you dir du toi tu eres tú usted",
    # Object pronouns that can precede their verb.
    "thee": "dich euch te vous",
    "yourself": "yourself yourselves",
    "your": "your dein deine deinen ta tes ton vos votre tus",
    "owner": "her his its my our their mein meine ma mon mi su",
    "kin": "children face family father husband kids mother wife familie kinder enfants famille familia hijos",
    "article": "a an ein eine un una une",
    # Words that link a subject to its predicate, or a verb to its object.
    "link": """all already am are aren complete have just little m of re really so such total very bist habe ai es êtes
        ne muy""",
    "negation": "'t never no nobody not kein keine nicht nie niemals jamais pas nunca",
    "report": """called calls quoted reported said says shouted wrote nannte sagte schrieb dit traité écrit dijo
        escribió llamó""",
    "aside": "because how if when weil wenn wie comment quand si cómo cuando porque",
    "pause": ", : but aber sondern mais pero sino",
    "quote": '" “ ” „ « »',
    "end": ". ! ? ;",
}
TOKEN_PATTERN = re.compile(
    r"""[^\W_]+|['’](?:t|ll)\b|[.!?;,:\n"“”„«»]""", re.IGNORECASE
)
SYMBOLS = (*LEXICON, "other")
ADDRESSEE_SYMBOLS = ("you", "thee", "yourself")
INTENT_SYMBOLS = ("intent", "own_intent")

# Abuse categories in ascending order of severity, with their prior weights before training on labels.
PRIOR_SEVERITIES = {
    "negated": 0.2,
    "reported": 0.3,
    "warning": 0.5,
    "insult": 1.0,
    "aimed": 2.0,
    "threat": 3.0,
}
# Scope of a negation, in non-abusive tokens. The limit does not apply when the negation governs an intent.
NEGATION_SCOPE = 3

# A transducer maps (state, input symbol) to (next state, output symbol, weight). The initial state is None.
Transducer = Callable[[Hashable, str], tuple[Hashable, str | None, float]]


def tag_threats(state, symbol):
    """Tag a harm verb as `menace` if the speaker intends it, or as `hazard` if another subject will cause it."""
    follows_speaker, harm_tag = state or (False, None)
    if symbol in ("end", "aside"):
        return None, symbol, 0.0
    if symbol == "own_intent" or (symbol == "intent" and follows_speaker):
        harm_tag = "menace"
    elif symbol == "intent":
        harm_tag = harm_tag or "hazard"
    follows_speaker = symbol == "speaker" or (
        follows_speaker and symbol in ("link", "negation", "thee")
    )
    return (
        (follows_speaker, harm_tag),
        harm_tag or symbol if symbol == "harm" else symbol,
        0.0,
    )


def tag_insults(state, symbol):
    """Tag an insult as `aimed` if it describes the addressee, or follows a pause in a clause that mentions them."""
    if symbol in ADDRESSEE_SYMBOLS:
        return "addressed", symbol, 0.0
    if symbol in ("your", "owner"):
        return symbol, symbol, 0.0
    if symbol in ("slur", "mild") and state in ("your", "owner"):
        return None, "other", 0.0
    if symbol in ("slur", "slight", "mild"):
        if state in ("addressed", "article", "your"):
            return "addressed", "aimed", 0.0
        return (
            state if state == "lapsed" else None,
            "other" if symbol == "mild" else "insult",
            0.0,
        )
    if symbol == "end" or state in (None, "your", "owner"):
        return None, symbol, 0.0
    if symbol == "pause":
        return "addressed", symbol, 0.0
    if symbol == "article" and state != "lapsed":
        return "article", symbol, 0.0
    # Allow one arbitrary modifier between an article and its noun.
    is_addressed = state == "article" or (
        state == "addressed" and symbol in ("link", "negation")
    )
    return "addressed" if is_addressed else "lapsed", symbol, 0.0


def tag_harm_targets(state, symbol):
    """Tag harm as a `threat` or `warning` only if its object is the addressee, or their body or family."""
    category_by_verb = {"menace": "threat", "hazard": "warning"}
    verb, expected = state or (None, None)
    if symbol in ("menace", "hazard", "harm"):
        if expected == "verb" and symbol in category_by_verb:
            return None, category_by_verb[symbol], 0.0
        return (symbol, "object"), "other", 0.0

    fallback_state = (None, "verb") if symbol == "thee" else None
    if (expected == "object" and symbol in ADDRESSEE_SYMBOLS) or (
        expected == "kin" and symbol == "kin"
    ):
        # Without an intent marker, a harm verb followed by `yourself` is an imperative and counts as a threat.
        return (
            fallback_state,
            category_by_verb.get(verb, "threat" if symbol == "yourself" else symbol),
            0.0,
        )
    if expected == "object" and symbol == "your":
        return (verb, "kin"), symbol, 0.0
    if expected == "verb":
        keep_state = symbol not in ("pause", "aside", "end")
    else:
        keep_state = symbol == "link" or (
            expected == "kin" and symbol in ("aimed", "insult")
        )
    return state if keep_state else fallback_state, symbol, 0.0


def tag_negation(state, symbol):
    """Tag abuse as `negated` within a negation's scope, and harm at any distance if its intent is negated."""
    scope, follows_intent, intent_negated = state or (0, False, False)
    if symbol in ("pause", "aside", "speaker", "end"):
        return None, symbol, 0.0
    if symbol in PRIOR_SEVERITIES:
        is_negated = scope or (intent_negated and symbol in ("threat", "warning"))
        return (scope, False, intent_negated), "negated" if is_negated else symbol, 0.0
    intent_negated = (
        intent_negated
        or (symbol == "negation" and follows_intent)
        or (symbol in INTENT_SYMBOLS and scope > 0)
    )
    follows_intent = symbol in INTENT_SYMBOLS or (
        follows_intent and symbol in ("link", "thee")
    )
    return (
        (
            NEGATION_SCOPE if symbol == "negation" else max(scope - 1, 0),
            follows_intent,
            intent_negated,
        ),
        symbol,
        0.0,
    )


def tag_reported_speech(state, symbol):
    """Tag abuse as `reported` from someone else's reporting verb to the end of the clause or following quotation."""
    if symbol == "end" or (symbol == "quote" and state == "quoting"):
        return None, symbol, 0.0
    if state in ("reporting", "quoting"):
        is_abuse = symbol in PRIOR_SEVERITIES and symbol != "negated"
        return (
            "quoting" if symbol == "quote" else state,
            "reported" if is_abuse else symbol,
            0.0,
        )
    if symbol == "speaker" or (state == "speaker" and symbol == "link"):
        return "speaker", symbol, 0.0
    return (
        "reporting" if symbol == "report" and state != "speaker" else None,
        symbol,
        0.0,
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second` and sums their weights."""

    def composed(state, symbol):
        first_state, second_state = state or (None, None)
        first_state, intermediate, first_weight = first(first_state, symbol)
        second_state, output, second_weight = second(second_state, intermediate)
        return (first_state, second_state), output, first_weight + second_weight

    return composed


def compile_grammar(
    severities: Mapping[str, float],
) -> list[dict[str, tuple[int, str | None, float]]]:
    """Compile the composed grammar into a transition table over its reachable states. State 0 is the initial state."""

    def apply_severity(_, symbol):
        return (
            None,
            symbol if symbol in severities else None,
            severities.get(symbol, 0.0),
        )

    fst = reduce(
        compose,
        [
            tag_threats,
            tag_insults,
            tag_harm_targets,
            tag_negation,
            tag_reported_speech,
            apply_severity,
        ],
    )
    states, state_ids, arcs = [None], {None: 0}, []
    for state in states:
        arcs.append({})
        for symbol in SYMBOLS:
            next_state, output, weight = fst(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[-1][symbol] = (state_ids[next_state], output, weight)
    return arcs
