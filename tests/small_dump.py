"""A synthetic six-record dump, small enough to compute the expected tables and reports by hand."""

from pathlib import Path

SMALL_DUMP = """\
# Synthetic catalog dump
Total items: 6

Id:   0
ASIN: A0
  discontinued product

Id:   1
ASIN: A1
  title: River Atlas
  group: Book
  salesrank: 500
  similar: 5  A2  A3  A4  A0  X9
  categories: 2
   |Books[10]|Travel[11]|General[12]
   |Books[10]|Science[13]
  reviews: total: 9  downloaded: 7  avg rating: 3.5
    2003-1-5  cutomer: C1  rating: 5  votes:  10  helpful:   9
    2003-1-5  cutomer: C2  rating: 2  votes:  12  helpful:   9
    2003-2-10  cutomer: C3  rating: 4  votes:   8  helpful:   7
    2003-2-10  cutomer: C3  rating: 4  votes:   8  helpful:   7
    2003-11-20  cutomer:  D4  rating: 1  votes:   5  helpful:   3
    2004-6-1  cutomer: C5  rating: 5  votes:   3  helpful:   3
    2004-6-2  cutomer: C1  rating: 5  votes:   0  helpful:   0

Id:   2
ASIN: A2
  title: Study group: a handbook
  group: Book
  salesrank: 20
  similar: 1  A1
  categories: 1
   |Books[10]|Science[13]|General[14]
  reviews: total: 2  downloaded: 2  avg rating: 3.5
    2002-12-31  cutomer: C1  rating: 4  votes:   2  helpful:   1
    2003-1-1  cutomer: C2  rating: 3  votes:   6  helpful:   6

Id:   3
ASIN: A3
  title: Unranked Notes
  group: Book
  salesrank: -1
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   4
ASIN: A4
  title: Canções do Mar
  group: Music
  salesrank: 500
  similar: 1  X9
  categories: 1
   |[20]|Silva, Ana [guitar][21]
  reviews: total: 1  downloaded: 1  avg rating: 5
    2005-3-7  cutomer: C2  rating: 5  votes:   4  helpful:   4

Id:   5
ASIN: A5
  title: Zero Hour
  group: Book
  salesrank: 0
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0
"""


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)
