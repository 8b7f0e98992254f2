"""Usual wordings of licence notices, and whole licence texts, by SPDX identifier.

What tells a licence from its relatives stands in braces: a notice counts only if it has those words, one after another.
Notices that leave the version or variant open, and reserved rights, have a ``LicenseRef-`` name.
"""

from __future__ import annotations

import re
from importlib.resources import files

#: Names in "licensed under the ...".
_NAMES = {
    "Apache-2.0": ("{Apache} License, Version {2.0}", "{Apache} License {v2.0}", "{Apache 2.0} License"),
    "MIT": ("{MIT} License",),
    "MIT-0": ("{MIT No Attribution} License", "{MIT-0} License"),
    "ISC": ("{ISC} License",),
    "Zlib": ("{zlib} License",),
    "Unlicense": ("{Unlicense} License",),
    "BSL-1.0": ("{Boost} Software License, Version {1.0}",),
    "BSD-2-Clause": ("{BSD 2-Clause} License", "{2-Clause BSD} License", "{Simplified BSD} License"),
    "BSD-3-Clause": ("{BSD 3-Clause} License", "{3-Clause BSD} License", "{New BSD} License", "{Modified BSD} License"),
    "LicenseRef-BSD": ("{BSD} License",),
    "MPL-1.1": ("{Mozilla} Public License, version {1.1}", "{Mozilla} Public License {v1.1}"),
    "MPL-2.0": ("{Mozilla} Public License, version {2.0}", "{Mozilla} Public License {v2.0}"),
    "EPL-1.0": ("{Eclipse} Public License, version {1.0}", "{Eclipse} Public License {v1.0}"),
    "EPL-2.0": ("{Eclipse} Public License, version {2.0}", "{Eclipse} Public License {v2.0}"),
    "CC0-1.0": ("{CC0 1.0} Universal License",),
}
#: Sentences that open a licence or stand in the head of a file.
_SENTENCES = {
    "Apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "Licensed under {MIT}",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is hereby "
        "granted, {provided} that the above copyright notice and this permission notice appear in all copies",
    ),
    "Unlicense": ("This is free and {unencumbered} software released into the public domain", "Released under the {Unlicense}"),
    "LicenseRef-BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}",),
    "MPL-1.1": ("The contents of this file are subject to the {Mozilla} Public License Version {1.1}",),
    "EPL-1.0": ("made available under the terms of the {Eclipse} Public License {v1.0}",),
    "EPL-2.0": ("made available under the terms of the {Eclipse} Public License {2.0}",),
    "CC0-1.0": ("{creativecommons.org/publicdomain/zero/1.0}",),
    "LicenseRef-All-Rights-Reserved": ("All {rights reserved}",),
}
#: Names and versions of the GNU licences.
_GNU = {
    "GPL": ("General Public", ("1", "2", "3")),
    "LGPL": ("{Lesser} General Public", ("2", "2.1", "3")),
    "AGPL": ("{Affero} General Public", ("3",)),
    "GFDL": ("{Free Documentation}", ("1.1", "1.2", "1.3")),
}
_CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "BY-NC": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                 "Attribution-NonCommercial-No Derivative Works"),
}
#: What must stand in a whole text, in order; the texts are in the folder ``licenses``.
_WHOLE = {
    "0BSD": ("fee",), "Apache-2.0": ("Apache License Version 2.0",), "BSD-2-Clause": ("binary forms",),
    "BSD-3-Clause": ("binary forms", "endorse"), "BSL-1.0": ("third parties",), "CC0-1.0": ("CC0 1.0",),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2",), "GFDL-1.3": ("GNU Free Documentation License Version 1.3",),
    "GPL-1.0": ("GNU General Public License Version 1",), "GPL-2.0": ("GNU General Public License Version 2",),
    "GPL-3.0": ("GNU General Public License Version 3",), "ISC": ("fee", "provided"),
    "LGPL-2.0": ("GNU Library General Public License Version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3",), "MIT": ("sublicense",), "MIT-0": ("sublicense",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",), "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "Unlicense": ("unencumbered",), "Zlib": ("altered",),
}


def _gnu(short: str, name: str, version: str) -> list[str]:
    title = f"{{GNU}} {name} License"
    return [
        f"licensed under the {title}, {{version {version}}}",
        f"licensed under the {title} {{v{version}}}",
        f"licensed under the {{GNU}} {name} {{License {version}}}",
        f"it under the terms of the {title} as published by the Free Software Foundation, either {{version {version}}}",
        f"it under the terms of the {title} {{version {version}}} as published by the Free Software Foundation",
        f"licensed under the {{{short}v{version}}}", f"licensed under the {{{short} v{version}}}",
        f"licensed under the {{{short} {version}}}", f"licensed under the {{{short} version {version}}}",
    ]


def _creative_commons(short: str, names: tuple[str, ...], version: str) -> list[str]:
    area = "International" if version == "4.0" else "Unported"
    return [
        f"Licensed under {{CC {short} {version}}}", f"{{creativecommons.org/licenses/{short}/{version}}}",
        *(f"licensed under a Creative Commons {{{name} {version}}} {area} License" for name in names),
    ]


def _whole(identifier: str, needed: tuple[str, ...]) -> str:
    text = (files(__package__) / "licenses" / f"{identifier}.txt").read_text("utf-8")
    for phrase in needed:
        text = re.sub(r"\b" + r"\W+".join(re.findall(r"\w+", phrase)) + r"\b", r"{\g<0>}", text, count=1, flags=re.IGNORECASE)
    return text


def usual_notices() -> dict[str, list[str]]:
    """Wordings by SPDX identifier."""
    found: dict[str, list[str]] = {}
    for identifier, names in _NAMES.items():
        found.setdefault(identifier, []).extend(f"Licensed under the {name}" for name in names)
    for identifier, sentences in _SENTENCES.items():
        found.setdefault(identifier, []).extend(sentences)
    for short, (name, versions) in _GNU.items():
        found[f"LicenseRef-{short}"] = [f"licensed under the {{GNU}} {name} License"]
        for version in versions:
            identifier = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            found.setdefault(identifier, []).extend(_gnu(short, name, version))
    found["LGPL-2.0"] += _gnu("LGPL", "{Library} General Public", "2")
    for short, names in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{version}"] = _creative_commons(short, names, version)
    for identifier, needed in _WHOLE.items():
        found.setdefault(identifier, []).append(_whole(identifier, needed))
    for identifier, wordings in found.items():
        if not identifier.startswith("LicenseRef-"):
            wordings.append(f"{{SPDX-License-Identifier: {identifier}}}")
    return found
