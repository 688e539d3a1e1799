"""Sentences and short forms that point to one license without spelling out its name.

Each is a pattern over lower-case words, with a word that every match contains and the license's label.
"""

from __future__ import annotations

_BODIES = """
permission | mit | permission is hereby granted free of charge to any person obtaining a copy
permission | ncsa | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
permission | ofl | permission is hereby granted free of charge to any person obtaining a copy of the font software
permission | bsl-1.0 | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
permission | upl-1.0 | permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data
permission | 0bsd | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
permission | isc | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
permission | hpnd | permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted
permission | postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
permission | zlib | permission is granted to anyone to use this software for any purpose including commercial applications
redistribution | bsd | redistribution and use in source and binary forms
distribution | bsd-2-clause | materials provided with the distribution this software is provided by
endorse | bsd-3-clause | names of its contributors may be used to endorse or promote products derived from this software
endorse | bsd-3-clause | name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
advertising | bsd-4-clause | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
perpetual | apache-2.0 | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
unencumbered | unlicense | this is free and unencumbered software released into the public domain
anyone | unlicense | anyone is free to copy modify publish use compile sell or distribute this software
fuck | wtfpl | do what the fuck you want to(?: public license)?
waived | cc0-1.0 | has waived all copyright and related or neighboring rights
published | gpl-1.0 | gnu general public license as published by the free software foundation(?: either)? version 1
published | gpl-2.0 | gnu general public license as published by the free software foundation(?: either)? version 2
published | gpl-3.0 | gnu general public license as published by the free software foundation(?: either)? version 3
published | lgpl-2.0 | gnu library general public license as published by the free software foundation(?: either)? version 2
published | lgpl-2.1 | gnu lesser general public license as published by the free software foundation(?: either)? version 2 1
published | lgpl-3.0 | gnu lesser general public license as published by the free software foundation(?: either)? version 3
published | agpl-3.0 | gnu affero general public license as published by the free software foundation(?: either)? version 3
notice | gpl-2.0 | this license applies to any program or other work which contains a notice placed by the copyright holder
copyleft | gpl-3.0 | the gnu general public license is a free copyleft license for software and other kinds of works
copyleft | agpl-3.0 | the gnu affero general public license is a free copyleft license for software and other kinds of works
specially | lgpl-2.0 | the library general public license applies to some specially designated free software foundation software
specially | lgpl-2.1 | the lesser general public license applies to some specially designated software packages
incorporates | lgpl-3.0 | this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
manual | gfdl | the purpose of this license is to make a manual textbook or other functional and useful document free
covered | mpl-2.0 | covered software is provided under this license on an as is basis
package | artistic-1.0 | the intent of this document is to state the conditions under which a package may be copied
package | artistic-2.0 | this license establishes the terms under which a given free software package may be copied modified distributed
reciprocal | ms-rl | conditions and limitations a reciprocal grants
trademark | ms-pl | conditions and limitations a no trademark license
python | psf-2.0 | this license agreement is between the python software foundation
retain | beerware | as long as you retain this notice you can do whatever you want with this stuff
evil | json | the software shall be used for good not evil
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
perl | perl | under the same terms as perl(?: itself)?
"""

_SHORT_FORMS = """
mit | mit | licen[cs]ed under(?: the)? mit
mit | mit | (?:released|distributed|available) under(?: the)? mit
mit | mit | mit licen[cs]ed
mit | mit | licen[cs]e mit
mit | mit | mit lizenz
mit | mit | licencia mit
isc | isc | licen[cs]ed under(?: the)? isc
isc | isc | isc licen[cs]ed
bsd | bsd | bsd(?: style)? licen[cs]ed?
bsd | bsd | (?<=under |under the )bsd
apache | apache-2.0 | apache 2(?: 0)? licen[cs]ed?
apache | apache-2.0 | under(?: the)? apache 2(?: 0)?
apache | apache-2.0 | licen[cs]e apache 2(?: 0)?
apache | apache-2.0 | apache org licenses license 2 0
gplv1 | gpl-1.0 | gplv1
gplv2 | gpl-2.0 | gplv2
gplv3 | gpl-3.0 | gplv3
gpl2 | gpl-2.0 | gpl2
gpl3 | gpl-3.0 | gpl3
lgplv2 | lgpl-2.0 | lgplv2
lgplv2 | lgpl-2.1 | lgplv2 1
lgplv3 | lgpl-3.0 | lgplv3
agplv3 | agpl-3.0 | agplv3
mpl | mpl-1.1 | mpl 1 1
mpl | mpl-2.0 | mpl 2 0
cddl | cddl-1.0 | cddl 1 0
cddl | cddl-1.1 | cddl 1 1
eupl | eupl-1.1 | eupl(?: v| version)? 1 1
eupl | eupl-1.2 | eupl(?: v| version)? 1 2
epl | epl-1.0 | under(?: the)? epl(?: v| version)? 1 0
epl | epl-2.0 | under(?: the)? epl(?: v| version)? 2 0
cc | cc-by | cc by licen[cs]e
cc | cc-by | (?<=under |under a |under the )cc by
cc | cc-by-1.0 | cc by(?: licen[cs]e)?(?: version| v)? 1(?: 0)?
cc | cc-by-2.0 | cc by(?: licen[cs]e)?(?: version| v)? 2(?: 0)?
cc | cc-by-2.5 | cc by(?: licen[cs]e)?(?: version| v)? 2 5
cc | cc-by-3.0 | cc by(?: licen[cs]e)?(?: version| v)? 3(?: 0)?
cc | cc-by-4.0 | cc by(?: licen[cs]e)?(?: version| v)? 4(?: 0)?
publicdomain | cc0-1.0 | creativecommons org publicdomain zero 1 0
opensource | mit | opensource org licenses mit
opensource | isc | opensource org licenses isc
opensource | bsd-2-clause | opensource org licenses bsd 2 clause
opensource | bsd-3-clause | opensource org licenses bsd 3 clause
"""


def _read(lines: str) -> list[tuple[str, str, str]]:
    return [tuple(part.strip() for part in line.split(" | ")) for line in lines.strip().splitlines()]


#: Keyword, label and pattern.
BODIES, SHORT_FORMS = _read(_BODIES), _read(_SHORT_FORMS)
