"""Names and texts of licenses, in lower case with words separated by blanks."""

from __future__ import annotations

# Phrases that count wherever their words stand consecutively: label, words.
EXACT_PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

# Names by which texts refer to a license: label, words. The longest name at a
# place counts.
NAMES = [
    ("apache-2.0", "apache license version 2"),
    ("apache-2.0", "apache license v2"),
    ("apache-2.0", "apache license 2"),
    ("apache-2.0", "apache software license version 2"),
    ("apache-2.0", "apache software license 2"),
    ("apache-2.0", "under apache 2"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("bsd", "2 clause bsd"),
    ("bsd", "3 clause bsd"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl-3.0", "gnu general public license v3"),
    ("gpl-3.0", "gnu general public license 3"),
    ("gpl-3.0", "gnu gpl version 3"),
    ("gpl-3.0", "gnu gpl v3"),
    ("gpl-3.0", "gpl version 3"),
    ("gpl-3.0", "gpl v3"),
    ("gpl-3.0", "under gplv3"),
    ("gpl-3.0", "the gplv3"),
    ("gpl-3.0", "gplv3 license"),
    ("gpl-3.0", "license gplv3"),
    ("isc", "isc license"),
    ("mit", "mit license"),
    ("mpl-2.0", "mozilla public license version 2"),
    ("mpl-2.0", "mozilla public license 2"),
]

# Whole sentences that put a text under a license: label, words.
STATEMENTS = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
]

# A name that follows closely after one of these does not count.
DENIALS = [
    "not available", "not covered", "not distributed", "not licensed", "not offered", "not published", "not released", "not under",
    "never licensed", "never released", "no longer",
]

# License texts and the notices that stand for them, which may have words
# changed: label, words that must stand there, text.
TEXTS = [
    ("mit", "person obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    (
        "mit",
        "person obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright "
        "holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or "
        "in connection with the software or the use or other dealings in the software",
    ),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    (
        "bsd",
        "binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
        "are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution",
    ),
    (
        "isc",
        "distribute this software",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "apache-2.0",
        "version 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may "
        "obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing "
        "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express "
        "or implied",
    ),
    (
        "gpl-3.0",
        "either version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation either version 3 of the license or at your option any later version",
    ),
]

# Two of these in a row stand in any English text and say nothing about a license.
COMMON_WORDS = "a all an and any are as at be by for from in is it of on or that the this to with you".split()
