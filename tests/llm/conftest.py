from pathlib import Path

import pytest

from parkpulse.llm.queries import RANKS_FILE
from parkpulse.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_file(RANKS_FILE)


@pytest.fixture(scope="session")
def small_corpus_dir(sample_dir):
    """A corpus of a few hundred documents, including duplicates and repeated passages."""
    return str(Path(sample_dir).with_name("sf0.001"))
