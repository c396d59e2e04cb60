"""What licence notices look like: names, openings and closings of the texts, and sentences to learn from.

Everything is written as ``licences.canonical`` leaves it: lower case, without
quotes, commas, brackets and slashes.
"""

#: The names by which notices call each family.
NAMES = {
    "mit": ("mit", "mit license", "expat license", "x11 license", "mit-style license"),
    "apache": ("apache license version 2.0", "apache license", "apache 2.0", "apache software license", "apache 2.0 license"),
    "bsd": ("bsd", "bsd license", "bsd 3-clause license", "bsd 2-clause license", "new bsd license", "0bsd", "bsd-style license"),
    "isc": ("isc", "isc license"),
    "gpl": ("gpl", "gnu general public license", "gnu general public license version 3", "gnu gpl", "gpl 3.0"),
    "lgpl": ("lgpl", "gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl 2.1"),
    "agpl": ("agpl", "gnu affero general public license", "affero general public license", "gnu agpl", "agpl 3.0"),
    "mpl": ("mpl", "mozilla public license", "mozilla public license version 2.0", "mpl 2.0"),
    "epl": ("epl", "eclipse public license", "eclipse public license 2.0", "epl 2.0"),
    "cddl": ("cddl", "common development and distribution license", "cddl 1.0"),
    "boost": ("bsl 1.0", "boost software license", "boost software license version 1.0", "boost license"),
    "zlib": ("zlib", "zlib license", "zlib libpng license"),
    "artistic": ("artistic license", "artistic license 2.0", "artistic 2.0", "perl artistic license"),
    "unlicense": ("unlicense", "the unlicense"),
    "wtfpl": ("wtfpl", "do what the fuck you want to public license"),
    "ofl": ("ofl", "sil open font license", "open font license", "ofl 1.1", "sil open font license version 1.1"),
    "eupl": ("eupl", "european union public licence", "european union public license", "eupl 1.2"),
    "cc0": ("cc0", "cc0 1.0", "cc0 1.0 universal"),
    "cc-by": ("cc by", "cc by 4.0", "cc by 4.0 international"),
    "cc-by-sa": ("cc by-sa", "cc by-sa 4.0", "cc by-sa 4.0 international"),
    "cc-by-nc": ("cc by-nc", "cc by-nc 4.0", "cc by-nc 4.0 international"),
    "cc-by-nd": ("cc by-nd", "cc by-nd 4.0", "cc by-nd 4.0 international"),
    "cc-by-nc-sa": ("cc by-nc-sa", "cc by-nc-sa 4.0", "cc by-nc-sa 4.0 international"),
    "cc-by-nc-nd": ("cc by-nc-nd", "cc by-nc-nd 4.0", "cc by-nc-nd 4.0 international"),
}

#: Statements that keep all rights, which place nothing under a licence.
RESERVED = ("all rights reserved", "no part of this publication may be reproduced", "without prior written permission")

_GRANT = "permission is hereby granted free of charge to any person "
_COPYLEFT = r"is free software:? you can redistribute it and or modify it under the terms of the "
_RECEIVED = r"received a copy of the {}(?: general public)? license(?: version [0-9.]+)?(?: along with [a-z]+ [a-z]+)?"

#: Standard headers and full texts: (family, pattern of the opening words, pattern of the closing words).
#: Full texts come before the headers that they quote.
TEXTS = (
    ("gpl", r"gnu general public license version [123][ .]+(?:[0-9]+ )?[a-z]+ (?:1989|1991|2007)",
     r"why-not-lgpl.html|use the gnu (?:lesser|library) general public license instead of this license|that s all there is to it"),
    ("lgpl", r"gnu lesser general public license version 3[ .]+[0-9]+ [a-z]+ 2007", r"permanent authorization for you to choose that version for the library"),
    ("lgpl", r"gnu (?:lesser|library) general public license version 2(?:\.1)?[ .]+(?:[0-9]+ )?[a-z]+ 19[0-9]+", r"that s all there is to it"),
    ("agpl", r"gnu affero general public license version 3[ .]+[0-9]+ [a-z]+ 2007", r"apply and follow the gnu agpl see https? www.gnu.org licenses"),
    ("apache", r"apache license version 2.0 january 2004",
     r"accepting any such warranty or additional liability(?:[ .]+end of terms and conditions(?:[ .]+appendix how to apply the apache license to your work"
     r".{1,2000}?limitations under the license)?)?"),
    ("mpl", r"mozilla public license version 2.0 (?:[-=]+ )?1. definitions", r"incompatible with secondary licenses as defined by the mozilla public license v 2.0"),
    ("mpl", r"mozilla public license version 1.1 (?:[-=]+ )?1. definitions", r"source code files of the original code"),
    ("epl", r"eclipse public license -? ?v [12].0 the accompanying program is provided under the terms of this eclipse public license",
     r"accurate notices of copyright ownership|waives its rights to a jury trial in any resulting litigation"),
    ("cddl", r"common development and distribution license (?:cddl )?version 1.[01] 1. definitions", r"constitute any admission of liability"),
    ("artistic", r"artistic license preamble the intent of this document is to state the conditions", r"fitness for a particular purpose. the end"),
    ("artistic", r"artistic license 2.0 copyright c 2000-2006 the perl foundation", r"even if advised of the possibility of such damage"),
    ("ofl", r"sil open font license version 1.1 - 26 february 2007", r"other dealings in the font software"),
    ("eupl", r"european union public licen[cs]e v 1.[12] eupl", r"require the production of a new eupl version"),
    ("cc0", r"cc0 1.0 universal (?:cc |legal code|cc0)", r"no duty or obligation with respect to this cc0 or use of the work"),
    ("unknown", r"gnu free documentation license version 1.[123][ .]+(?:[0-9]+ )?[a-z]+ 200[0-9]", r"to permit their use in free software"),
    *((f"cc-{kind}", rf"cc {kind} 4.0 international public license by exercising the licensed rights", r"may be contacted at creativecommons.org")
      for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")),
    ("mit", _GRANT + "obtaining a copy of", r"other dealings in (?:the|this) [a-z]+"),
    ("boost", _GRANT + "or organization obtaining a copy of", r"other dealings in the software"),
    ("bsd", r"redistribution and use in source and binary forms", r"possibility of such damages?"),
    ("isc", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
     r"use or performance of this software"),
    ("zlib", r"this software is provided as[ -]is without any express or implied warranty", r"removed or altered from any source distribution"),
    ("unlicense", r"this is free and unencumbered software released into the public domain",
     r"other dealings in the software(?:. for more information please refer to https? (?:www.)?unlicense.org)?"),
    ("wtfpl", r"do what the fuck you want to public license version 2", r"you just do what the fuck you want to"),
    ("gpl", _COPYLEFT + r"gnu general public license", _RECEIVED.format("gnu")),
    ("lgpl", _COPYLEFT + r"gnu (?:lesser|library) general public license", _RECEIVED.format("gnu (?:lesser|library)")),
    ("agpl", _COPYLEFT + r"gnu affero general public license", _RECEIVED.format("gnu affero")),
    ("apache", r"under the apache license version 2.0 the license", r"limitations under the license"),
    ("mpl", r"source code form is subject to the terms of the mozilla public license v 2.0", r"mozilla.org mpl 2.0"),
    ("cddl", r"subject to the terms of the common development and distribution license", r"portions copyright"),
)

#: Sentences that place something under a licence; {} is its name.
NOTICES = (
    "released under the {}", "licensed under the {}", "licensed under {}", "this work is licensed under a {} license", "this project is licensed under the terms of the {}",
    "distributed under the {}", "the code is available under the {}", "license {}", "spdx-license-identifier {}", "published under {}", "this library is {} licensed",
    "you may use this file under the terms of the {}", "this software is subject to the terms of the {}", "made available under {}", "all content is provided under the {}",
    "it is free software released under {}", "text is available under the {}", "this file is covered by the {}", "you can redistribute it under the terms of the {}",
    "this program and the accompanying materials are made available under the terms of the {}", "this font software is licensed under the {}",
    "the contents are subject to the {}", "photo licensed {}", "you can use this code under {}", "the author waived all rights under {}",
    "this project uses the {}", "this package uses the {} license", "the library is covered by the {}", "{} licensed", "this tool is {} licensed", "the source is {} licensed and free to use",
    "code {}", "docs {}", "documentation {}", "photos {}", "images are {}", "data {}", "terms {}", "license osi approved {}", "copyright 2021 some body {}", "this file is under the {}",
    "use of this source code is governed by a {}", "governed by the {} that can be found in the license file", "our code is open source under the {}", "the project adopts the {}",
    "the text of this page is offered under the {}", "we release this data set under {}", "we publish our code under the {}", "this project has the {}", "this program is free software under the {}",
    "veröffentlicht unter der {} lizenz", "dieses werk steht unter der {}", "publié sous licence {}", "publicado bajo la licencia {}", "distribuido bajo licencia {}",
)
#: The same for a choice between two licences.
CHOICES = ("dual licensed under {} and {}", "licensed under either of {} or {} at your option", "available under the {} or the {}", "spdx-license-identifier {} or {}",
           "dual {} {} license", "dual license {} and {}", "license {} or {}", "code {} docs {}", "choose between the {} and the {} for this library")
#: Sentences that only mention a licence.
MENTIONS = (
    "the {} is a popular open source license", "we compared the {} with other licenses", "what does the {} require", "the {} was written by lawyers", "many projects use the {}",
    "he prefers the {} over other licenses", "the {} is compatible with most licenses", "an article about the {}", "is the {} a copyleft license", "read more about the {} on the site",
    "they moved away from the {}", "a lawyer explained the {} to the students", "see the {} for more details", "in court the {} was upheld", "you should have received a copy of the {}",
    "the authors of the {} met last year", "the {} allows commercial use", "some people do not like the {}", "the {} differs from the {}", "she wrote a book on the {}",
    "the history of the {}", "companies often avoid the {}", "{}", "the {}", "under pressure the board discussed the {}", "he released a book about the {}",
    "the code of the {} office was changed", "this project does not use the {}", "most projects use the {} today", "we discussed the {} and the {} at length", "docs about the {} are easy to find",
    "the {} covers derived works", "which projects use the {}", "the uses of the {} are many", "this article compares the {} and the {}", "the code review mentioned the {}", "the {} is short",
    "the {} protects users", "the {} was revised in 2013", "her data show that the {} is common", "photos of the {} authors", "the {} has a patent clause", "in 2007 a new version of the {} came out",
    "what is the difference between the {} and the {}", "this project left the {} behind", "our lawyers read the {}", "the terms of the {} are long", "this book covers the {}",
)
#: Names of licences outside the families, to learn what an unknown licence looks like.
OTHERS = (
    "sun community source license", "openssl license", "php license 3.01", "ms-pl", "python software foundation license", "ruby license", "postgresql license", "academic free license",
    "open database license", "private foo license", "acme software license agreement", "custom license", "common public license", "intel simplified software license", "elastic license 2.0",
    "business source license", "server side public license", "gnu free documentation license", "open government licence", "nasa open source agreement license", "company source license",
)
#: Legal words in ordinary sentences.
ORDINARY = (
    "he got permission to drive", "the driver lost his license", "a license is required to drive this car", "the state may revoke the license of any person", "he was licensed to practice medicine",
    "the software license costs 40 a year", "the court ruled on the license fees", "if not see https www.gnu.org licenses", "see the license for the specific language governing permissions",
    "you may obtain a copy of the license at", "she renewed her fishing license under the new law", "the story is in the public domain", "licensed doctors work under pressure",
    "driving without a license is an offence under state law", "the license plate was hidden under the car", "the city licensed twelve taxis", "a licensed electrician must do the work",
    "the bar got its license to sell beer", "researchers at mit licensed the patent to a company", "the team signed a license deal with the studio", "copyright and license laws are subject to change",
    "the license of the pub was subject to the terms of the council", "he studied at mit and got his pilot license", "the terms of the license were unfair",
    "this license applies to any work", "nothing in this license grants rights", "under this license you may copy the work", "subject to the terms and conditions of this license",
    "the text is under the above license", "each contributor grants you a license", "the terms of the licenses are listed below",
)
