"""Supported licence families, and synthetic labelled paragraphs generated from their text."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenceFamily(NamedTuple):
    """A licence's names, its standard notices, and the families its text cites."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()
    cites: tuple[str, ...] = ()


class Example(NamedTuple):
    """A paragraph, its family labels, and whether it is held out for calibration."""

    text: str
    labels: tuple[str, ...]
    held_out: bool


def _build_gnu_family(short_name: str, *variants: str) -> LicenceFamily:
    names = [
        f"{prefix}{variant}General Public License"
        for variant in variants
        for prefix in ("GNU ", "")
    ]
    names += [
        f"GNU {short_name}",
        short_name,
        f"{short_name}v2",
        f"{short_name}v3",
        f"GNU {variants[0]}GPL",
    ]
    return LicenceFamily(
        tuple(dict.fromkeys(names)), cites=tuple(sorted(set(_GNU) - {short_name}))
    )


def _build_creative_commons_family(*terms: str) -> LicenceFamily:
    term_names = dict(
        BY="Attribution", NC="Non Commercial", ND="No Derivatives", SA="Share Alike"
    )
    short_name = "-".join(terms)
    expanded_name = "-".join(map(term_names.get, terms))
    full_names = (
        f"Creative Commons {name}"
        for name in sorted({expanded_name, expanded_name.replace(" ", "")})
    )
    return LicenceFamily(
        (f"CC {short_name}", *full_names, f"creativecommons.org/licenses/{short_name}")
    )


_GNU = ("GPL", "LGPL", "AGPL")

FAMILIES: Mapping[str, LicenceFamily] = {
    "MIT": LicenceFamily(
        ("MIT License", "Expat License", "MIT", "Expat"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache", "Apache Software License", "apache.org/licenses"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license", "BSD"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "GPL": _build_gnu_family("GPL", ""),
    "LGPL": _build_gnu_family("LGPL", "Lesser ", "Library "),
    "AGPL": _build_gnu_family("AGPL", "Affero "),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
        cites=_GNU,
    ),
    "EPL": LicenceFamily(("Eclipse Public License", "EPL"), cites=("GPL",)),
    "CC-BY": _build_creative_commons_family("BY"),
    "CC-BY-SA": _build_creative_commons_family("BY", "SA"),
    "CC-BY-ND": _build_creative_commons_family("BY", "ND"),
    "CC-BY-NC": _build_creative_commons_family("BY", "NC"),
    "CC-BY-NC-SA": _build_creative_commons_family("BY", "NC", "SA"),
    "CC-BY-NC-ND": _build_creative_commons_family("BY", "NC", "ND"),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense", "Creative Commons Zero", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain",
            "Dedicated to the public domain",
            "Released into the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved",
            "Proprietary and confidential",
            "No part of this publication may be reproduced without prior written permission",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ),
    ),
}

# Names with other meanings, which need a version or an explicit licence statement as context.
AMBIGUOUS_NAMES = frozenset(
    ["Apache", "BSD", "CC BY", "EPL", "Expat", "ISC", "MIT", "MPL"]
)

# Sentence templates for training and calibration, then version suffixes and name separators.
_PHRASINGS = (
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Dual licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "The code is {} licensed.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright the authors. Use of this source code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation.",
)
_UNSEEN_PHRASINGS = (
    "Everything in this repository comes under the {}, unless a file says otherwise.",
    "You may share these pictures under {} with credit to the museum.",
    "The contents of this file are subject to the {}.",
)
_VERSIONS = (
    "",
    "",
    " 1.0",
    "-2.0",
    "-3.0",
    " 4.0 International",
    ", version 3",
    ", Version 2.1",
)
_JOINERS = (" OR ", " AND ", " or the ", ", ", "/")

# Licences outside the known families. The unseen ones are held out for calibration only.
_OTHER_LICENCES = (
    "Academic Free License",
    "Boost Software License",
    "Common Development and Distribution License",
    "End User License Agreement",
    "GNU All-permissive License",
    "LaTeX Project Public License",
    "Microsoft Public License",
    "Open Database License",
    "PostgreSQL License",
    "zlib License",
)
_UNSEEN_LICENCES = (
    "Artistic License",
    "Business Source License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Government Licence",
    "Python Software Foundation License",
    "Server Side Public License",
    "SIL Open Font License",
)
# Optional qualifiers between a synthetic name and the word "License".
_KINDS = ("", "", "", "Public", "Software", "Free", "Open Source")
# Sentences that share words with a notice without being one.
_HARD_NEGATIVES = (
    "You need a driving license to rent a car.",
    "The restaurant is licensed to sell wine.",
    "They studied physics at MIT and now work in software.",
    "Er kommt mit dem Zug.",
    "The Apache helicopter landed near the village.",
    "Restart the Apache server after you modify the file.",
    "The gnu is a large antelope.",
    "The park is open to the general public free of charge.",
    "All seats are reserved for members.",
    "Human rights apply to all people.",
    "Creative work is often done by the commons.",
    "Send a copy by mail and cc the authors.",
    "Version 2.0 was released under great pressure.",
    "The eclipse drew the public to the streets.",
    "Permission was granted to use the hall.",
    "The domain name is available for a fee.",
    "The EPL season ended with a late goal.",
    "See the license file for the terms and conditions.",
)
_VARIANTS, _LISTS, _INVENTED = 16, 1200, 400
_OMITTED_SHARE, _HELD_OUT_SHARE = 0.15, 0.2


def generate_labelled_paragraphs(
    families: Mapping[str, LicenceFamily],
) -> Iterator[Example]:
    """Yield single- and multi-licence statements, then notices and negatives with word dropout."""
    rng = random.Random(0)
    known = [
        (label, name) for label, family in families.items() for name in family.names
    ]
    unknown = [(UNKNOWN, name) for name in _OTHER_LICENCES + _UNSEEN_LICENCES]
    unknown = [
        entry for entry in unknown if entry[1] not in {name for _, name in known}
    ]
    phrasings = (*_PHRASINGS, *_UNSEEN_PHRASINGS, "{}", "{}")

    def build_example(phrasing: str, *licences: tuple[str, str]) -> Example:
        labels, names = zip(*licences)
        joined_names = rng.choice(_JOINERS).join(
            name + rng.choice(_VERSIONS) for name in names
        )
        is_unseen = phrasing in _UNSEEN_PHRASINGS or bool(
            set(names) & set(_UNSEEN_LICENCES)
        )
        text = phrasing.format(joined_names)
        return Example(text, () if text in AMBIGUOUS_NAMES else labels, is_unseen)

    yield from (
        build_example(phrasing, entry)
        for entry in known + unknown
        for phrasing in phrasings * 2
    )
    for (label, name), version in product(known, filter(None, _VERSIONS * 2)):
        yield Example(name + version, (label,), False)
    for number in range(_INVENTED):
        name = f"Name{number} {rng.choice(_KINDS)} License"
        yield build_example(rng.choice(phrasings), (UNKNOWN, name))
    # Favour short names, which are more common in multi-licence statements.
    weights = [1 / len(name) for _, name in known + unknown]
    for _ in range(_LISTS):
        licences = rng.choices(known + unknown, weights, k=rng.choice([2, 2, 3]))
        yield build_example(rng.choice(phrasings), *licences)

    notices = [
        ((label,), text)
        for label, family in families.items()
        for text in family.notices
    ]
    for labels, notice in notices + [((), text) for text in _HARD_NEGATIVES]:
        words = notice.split()
        for _ in range(_VARIANTS):
            dropped_indices = rng.sample(
                range(len(words)), int(len(words) * _OMITTED_SHARE)
            )
            text = " ".join(
                word for i, word in enumerate(words) if i not in dropped_indices
            )
            yield Example(text, labels, rng.random() < _HELD_OUT_SHARE)
