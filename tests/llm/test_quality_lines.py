"""Quality rules on single lines and pages, all made up for the test."""

import pytest

from opslake.llm.quality import QualityRules, judged, line_failure

FAILING = {
    "navigation": ["Home > Products > Contact", "Home / About us / Help", "Start · Preise · Kontakt", "News | Sport | Weather", "Accueil\tBoutique\tContact"],
    "boilerplate": [
        "We use cookies to improve your visit.", "Copyright 2021 Example Ltd. All rights reserved.", "Sign up for our newsletter today!",
        "By going on you agree to our Terms of Service.", "Diese Seite verwendet Cookies.", "Tous droits réservés.", "Consulte nuestra Política de privacidad.",
    ],
    "unfinished": ["Products", "Our ten best offers of the week", "Read the full"],
    "shouting": ["BUY THIS NOW AND SAVE MONEY.", "ÉCOUTEZ ÇA MAINTENANT ÉLÈVES."],
}
PASSING = [
    "The cat sat on the mat.", "He asked: \"Why do you bake cookies?\"", "Ja.", "今天天气很好。", "She or he / they may come - if they like - at nine in the evening.",
    "The court held that a visitor who never saw the terms of service could not have agreed to them, because nothing on the page told him that they were there or what they said.",
    "It was late. They had walked all day. The inn was", "The NASA probe left in May.",
]


@pytest.mark.parametrize("rule, line", [(r, x) for r, lines in FAILING.items() for x in lines])
def test_failing_lines(rule, line):
    assert line_failure(line.encode(), line.encode().split(), QualityRules()) == rule


@pytest.mark.parametrize("line", PASSING)
def test_passing_lines(line):
    assert line_failure(line.encode(), line.encode().split(), QualityRules()) is None


def test_pages():
    menu = "Home\nProducts\nOpening hours\nContact us\nAbout the shop\nJobs\nPress\nHelp"
    notice = "This site uses cookies to show you what you like.\nAll rights reserved by the owner of this shop."
    wrapped = "The old house stood at the end of the road, where\nPeter had lived for many years before he moved to\nthe town and forgot about the garden."
    assert [judged(t.encode(), QualityRules())["kept"] for t in (menu, notice, wrapped)] == [False, False, True]
    assert judged(wrapped.encode(), QualityRules())["clean_text"] == wrapped.encode()


def test_page_without_sentences():
    """Long lines of words that no sentence ever ends are not wrapped text."""
    page = "\n".join(" ".join(f"word{i * 9 + k}" for k in range(9)) for i in range(30))
    assert not judged(page.encode(), QualityRules())["kept"]
    assert judged((page[:400] + ".").encode(), QualityRules())["kept"]
