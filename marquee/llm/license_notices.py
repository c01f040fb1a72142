"""Notices of common licences by SPDX identifier: short references, standard headers and passages of the licence texts.

Words in braces are those that tell a licence from its relatives.  They must
follow each other in the text as they do here, so that neither another version
nor an added "Lesser" or "NonCommercial" passes for a small change.
"""

from __future__ import annotations

from itertools import product

#: Short references by name; two start each list, the others follow the passages.
_LEADS = ["Released {under the}", "Licensed {under the}"]
_MORE_LEADS = ["This work is licensed {under the}", "Distributed {under the} terms of the", "Licensed {under}"]

_NAMES = {
    "MIT": ["{MIT} License"],
    "Apache-1.1": ["{Apache} License, Version {1.1}"],
    "Apache-2.0": ["{Apache} License, Version {2}.0", "{Apache 2}.0 License"],
    "BSD-2-Clause": ["{BSD 2-Clause} License", "{2-Clause BSD} License", "{Simplified BSD} License"],
    "BSD-3-Clause": ["{BSD 3-Clause} License", "{3-Clause BSD} License", "{New BSD} License", "{Modified BSD} License"],
    "ISC": ["{ISC} License"],
    "Zlib": ["{zlib} License"],
    "Unlicense": ["{Unlicense} License"],
    "BSL-1.0": ["{Boost Software} License, Version {1.0}"],
    "MPL-1.1": ["{Mozilla Public} License, Version {1.1}"],
    "MPL-2.0": ["{Mozilla Public} License, Version {2.0}", "{Mozilla Public} License, {v2.0}"],
    "EPL-1.0": ["{Eclipse Public} License, Version {1.0}", "{Eclipse Public} License {v1.0}"],
    "EPL-2.0": ["{Eclipse Public} License, Version {2.0}", "{Eclipse Public} License {v2.0}"],
    "EUPL-1.2": ["{European Union Public} Licence, Version {1.2}", "{EUPL}, Version {1.2}"],
    "CDDL-1.0": ["{Common Development and Distribution} License, Version {1.0}"],
    "Artistic-2.0": ["{Artistic} License, Version {2.0}"],
    "OFL-1.1": ["{SIL Open Font} License, Version {1.1}"],
    "CC0-1.0": ["{Creative Commons Zero} {1.0} Universal License", "{CC0 1.0} Universal License"],
}

_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the "
)
_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
)
_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Standard headers and passages that belong to one licence each.
_PASSAGES = {
    "MIT": [_PERMISSION + "to do so, subject to the following conditions"],
    "MIT-0": [_PERMISSION + "{to do so. THE SOFTWARE IS PROVIDED} \"AS IS\", WITHOUT WARRANTY OF ANY KIND"],
    "NCSA": [_PERMISSION + "to do so, subject to the {following conditions: Redistributions of source code} must retain the above copyright notice"],
    "Apache-2.0": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://{www.apache.org/licenses/LICENSE-2.0}",
        "{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "BSD-2-Clause": [_CONDITIONS + "{distribution. THIS SOFTWARE IS PROVIDED} BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"],
    "BSD-3-Clause": [
        _CONDITIONS + "distribution. 3. Neither the name of the copyright holder nor the names of its contributors {may be used to endorse or promote} products "
        "derived from this software without specific prior written permission",
        _CONDITIONS + "distribution. 3. {Neither the name of}",
        _CONDITIONS + "distribution. 3. The name of the author {may not be used to endorse or promote} products derived from this software without specific prior written permission",
    ],
    "BSD-4-Clause": [_CONDITIONS + "distribution. 3. All {advertising materials mentioning features} or use of this software must display the following acknowledgement"],
    # The first sentence alone does not say which of the BSD licences it is.
    "LicenseRef-BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": [_USE, _USE + ", provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": [_USE.replace("hereby granted", "{hereby granted. THE SOFTWARE IS PROVIDED}") + " \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"],
    "HPND": ["Permission to use, copy, modify, and distribute {this software and its documentation} for any purpose and without fee is hereby granted, provided that the above copyright notice appear in all copies"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license "
        "(the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"
    ],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public} License Version {1.1} (the \"License\"); you may not use this file except in compliance with the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2.0}"],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public} License {v1.0} which accompanies this distribution",
        "{Eclipse Public} License - v {1.0} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public} License {2.0} which is available at",
        "{Eclipse Public} License - v {2.0} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner",
    ],
    **{
        f"GFDL-{v}": [f"Permission is granted to copy, distribute and/or modify this document under the terms of the {{GNU Free Documentation}} License, Version {{{v}}}"]
        for v in ("1.1", "1.2", "1.3")
    },
    "Artistic-1.0": ["The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control"],
    "GPL-1.0": ["The license agreements of most software companies try to keep users at the mercy of those companies. By contrast, {our General Public License} is intended"],
    "GPL-2.0": [
        "The licenses for most software are designed to take away your freedom to share and change it. "
        "By contrast, the {GNU General Public License is} intended to guarantee your freedom to share and change free software"
    ],
    "GPL-3.0": ["The {GNU General Public} License is a free, copyleft license for software and other kinds of works"],
    "LGPL-2.1": ["{This license, the Lesser General Public} License, applies to some specially designated software packages"],
    "LGPL-3.0": ["This version of the {GNU Lesser General Public} License incorporates the terms and conditions of {version 3} of the GNU General Public License"],
    "AGPL-3.0": ["The {GNU Affero General Public} License is a free, copyleft license for software and other kinds of works"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

#: The GNU licences: identifier, full name, abbreviation and version; all get the same phrasings.
_GNU = [
    *(("GPL", "GNU General Public", v) for v in ("1.0", "2.0", "3.0")),
    *(("LGPL", "GNU Lesser General Public", v) for v in ("2.0", "2.1", "3.0")),
    ("LGPL", "GNU Library General Public", "2.0"),
    *(("AGPL", "GNU Affero General Public", v) for v in ("1.0", "3.0")),
]
_CC = {"BY": [], "BY-SA": ["SA"], "BY-NC": ["NC"], "BY-ND": ["ND"], "BY-NC-SA": ["NC", "SA"], "BY-NC-ND": ["NC", "ND"]}
_CC_WORDS = {"SA": ["ShareAlike", "Share-Alike"], "NC": ["NonCommercial", "Non-Commercial"], "ND": ["NoDerivatives", "NoDerivs", "No-Derivatives"]}


def _gnu(short: str, name: str, version: str) -> list[str]:
    v = version.removesuffix(".0")
    names = [f"{{{name}}} License, version {{{v}}}", f"{{{name}}} License {{v{v}}}", f"{{{short}}} version {{{v}}}", f"{{{short} v{v}}}", f"{{{short}v{v}}}"]
    published = f"under the terms of the {{{name}}} License as published by the Free Software Foundation"
    return [
        *(f"{lead} {n}" for lead in [*_LEADS, *_MORE_LEADS] for n in names),
        f"{published}, either {{version {v}}}",
        f"{published}; {{version {v}}} of the License",
        f"you can redistribute it and/or modify it {published}, either {{version {v}}} of the License, or (at your option) any later version",
    ]


def _creative_commons(kind: str, version: str) -> list[str]:
    names = ["-".join(["Attribution", *words]) for words in product(*(_CC_WORDS[part] for part in _CC[kind]))]
    return [
        f"Licensed under {{CC {kind} {version}}}",
        *(f"licensed under a {{Creative Commons {name} {version}}} {port} License" for name in names for port in ("International", "Unported")),
        f"http://creativecommons.org/licenses/{{{kind}/{version}}}",
    ]


def notices() -> dict[str, list[str]]:
    """All notices by SPDX identifier; reserved rights and an unspecified BSD licence have none and get a ``LicenseRef``."""
    found = {name: [] for name in [*_NAMES, *_PASSAGES]}
    for name, texts in found.items():
        texts += [f"{lead} {n}" for lead in _LEADS for n in _NAMES.get(name, [])] + _PASSAGES.get(name, [])
        texts += [f"{lead} {n}" for lead in _MORE_LEADS for n in _NAMES.get(name, [])]
    for short, name, version in _GNU:
        found.setdefault(f"{short}-{version}", []).extend(_gnu(short, name, version))
    for kind, version in product(_CC, ("1.0", "2.0", "2.5", "3.0", "4.0")):
        found[f"CC-{kind}-{version}"] = _creative_commons(kind, version)
    for name, texts in found.items():
        if not name.startswith("LicenseRef-"):
            texts.append(f"SPDX-License-Identifier: {{{name}}}")
    return found
