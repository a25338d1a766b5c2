"""Gender labels: delivered codes and the first-name dictionary.

A customer's gender label comes from the recorded code unless a first name from the
dictionary occurs in the lower-cased full name; then the name decides. The
dictionary is ordered and the last matching key wins, so overlapping keys
("mariano" contains "maria") resolve the same way every time.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

MALE = "Masculino"
FEMALE = "Femenino"
UNKNOWN_GENDER = "No Informado"

# Delivered gender codes and their labels (matched exactly, case-sensitively).
GENDER_CODES = {"F": FEMALE, "M": MALE}

# First-name keys that imply a masculine label, in dictionary order.
MASCULINE_NAMES = [
    "pedro", "luis", "jorge", "carlos", "pablo", "juan", "diego", "andres", "matias",
    "franco", "nicolas", "sebastian", "alejandro", "gabriel", "daniel", "martin", "lucas",
    "santiago", "miguel", "jose", "fernando", "roberto", "eduardo", "alberto", "gustavo",
    "ricardo", "mario", "cristian", "facundo", "ezequiel", "leandro", "maximiliano",
    "ignacio", "federico", "mariano", "hernan", "leonardo", "victor", "hugo", "emilio",
    "raul", "oscar", "sergio", "julian", "gonzalo", "rodrigo", "agustin", "tomas", "marcos",
    "philippe", "hector", "walter", "claudio", "marcelo", "ernesto", "ivan", "ariel",
    "damian", "patricio", "esteban", "german", "christian", "javier", "ruben", "horacio",
    "nestor", "alfredo", "cesar", "omar", "rafael", "manuel", "alan", "brian", "kevin",
    "lautaro", "thiago", "mateo", "joaquin", "alexis",
]

# First-name keys that imply a feminine label, in dictionary order (after the masculine ones).
FEMININE_NAMES = [
    "maria", "laura", "ana", "sofia", "carla", "lucia", "valeria", "fatima", "andrea",
    "paula", "gabriela", "marina", "florencia", "natalia", "carolina", "claudia",
    "patricia", "silvia", "beatriz", "monica", "susana", "veronica", "alejandra", "marcela",
    "fernanda", "romina", "paola", "vanesa", "sabrina", "lorena", "cecilia", "roxana",
    "miriam", "graciela", "daniela", "camila", "martina", "julieta", "valentina", "micaela",
    "belen", "celeste", "noelia", "aldana", "magali", "nadia", "brenda", "melina", "gisela",
    "ivana", "norma", "rosa", "elena", "teresa", "alicia", "viviana", "karina", "soledad",
    "estela", "liliana", "adriana", "mariela", "silvina", "analia", "barbara", "virginia",
    "jessica", "cynthia", "elizabeth", "erica", "mia", "emma", "agustina", "milagros",
    "ailén", "ailen", "morena", "paz",
]


def name_dictionary() -> list[tuple[int, str, str]]:
    """The ordered dictionary as (rank, key, label); a higher rank wins a tie."""
    entries = [(k, MALE) for k in MASCULINE_NAMES] + [(k, FEMALE) for k in FEMININE_NAMES]
    return [(rank, key, label) for rank, (key, label) in enumerate(entries, start=1)]


def gender_from_name(name: str | Column,
                     dictionary: list[tuple[int, str, str]] | None = None) -> Column:
    """Label of the last dictionary key found inside the lower-cased name, or NULL.

    Keys of neighbouring ranks with the same label are searched for as one pattern,
    the highest ranks first, so the lookup needs no join and stops at the first hit.
    """
    entries = sorted(dictionary or name_dictionary(), reverse=True)
    lowered = F.lower(F.col(name) if isinstance(name, str) else name)
    return F.coalesce(*(F.when(lowered.rlike("|".join(re.escape(key) for _, key, _ in run)), F.lit(label))
                        for label, run in groupby(entries, key=lambda e: e[2])))


def gender_from_code(code: str | Column, codes: dict[str, str] | None = None) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in (codes or GENDER_CODES).items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr


def resolve_gender(name: str | Column, code: str | Column,
                   dictionary: list[tuple[int, str, str]] | None = None) -> Column:
    """Dictionary label, else the code's label, else 'No Informado'."""
    return F.coalesce(gender_from_name(name, dictionary), gender_from_code(code),
                      F.lit(UNKNOWN_GENDER))
