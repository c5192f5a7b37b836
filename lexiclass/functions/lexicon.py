"""Lexicons, class names and stop words.

A lexicon maps each class name to its keywords and names the class that wins
when no keyword matches or the top score is tied. The medical preset is the
default lexicon of the classification jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Lexicon:
    """Keyword lists per class plus the fallback class.

    ``extra_strip_terms`` are removed from text together with the keywords
    but never scored (class names, for instance).
    """

    keywords: dict[str, tuple[str, ...]]
    default_class: str
    extra_strip_terms: tuple[str, ...] = field(default_factory=tuple)

    @property
    def classes(self) -> list[str]:
        """Class names in ascending order (the order of every class array)."""
        return sorted(self.keywords)

    @property
    def class_order(self) -> list[str]:
        """Class names in the order they were declared."""
        return list(self.keywords)

    def strip_terms(self) -> list[str]:
        """Keywords in declared order, then the extra terms, without repeats."""
        seen: list[str] = []
        for cls in self.keywords:
            for kw in self.keywords[cls]:
                if kw not in seen:
                    seen.append(kw)
        for term in self.extra_strip_terms:
            if term not in seen:
                seen.append(term)
        return seen

    def keyword_rows(self) -> list[tuple[str, str]]:
        """(class, keyword) pairs in declared order."""
        return [(cls, kw) for cls in self.keywords for kw in self.keywords[cls]]


# Medical abstract lexicon: keywords of each class, in their published order,
# with Treatment as the fallback class; the three class names are stripped
# from text as well.
MEDICAL_LEXICON = Lexicon(
    keywords={
        "Treatment": ("intervention", "trial", "therapy", "drug", "dose",
                      "randomised", "placebo", "administered", "efficacy"),
        "Diagnosis": ("screening", "diagnostic", "sensitivity", "specificity",
                      "test", "accuracy", "imaging", "biopsy", "detection"),
        "Prevention": ("vaccine", "prevention", "prophylaxis", "risk reduction",
                       "protective", "immunisation", "incidence"),
    },
    default_class="Treatment",
    extra_strip_terms=("diagnosis", "treatment", "prevention"),
)

# Class names of the medical task in class-id order (alphabetical).
MEDICAL_CLASSES = ["Diagnosis", "Prevention", "Treatment"]

# Spark MLlib's default English stop-word list (StopWordsRemover, "english"),
# in the order Spark ships it.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't "
    "didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split()
