"""Licence families recognised by the scanner, with their names and standard notice text."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """The names, notices and SPDX ids that identify a licence family.

    A notice matches on its text alone. A name matches only within a licence grant, unless ``badges`` is set.
    """

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()
    spdx_ids: tuple[str, ...] = ()
    badges: bool = False


# This boilerplate also appears at the top of many open licences, so any grant in the same document takes precedence.
RIGHTS_RESERVED_NOTICES = (
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Tous droits réservés",
    "Todos los derechos reservados",
)

LICENCE_FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies",
        ),
        ("MIT",),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "BSD Licence",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
    ),
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache Licence",
            "Apache License, Version 2.0",
            "Apache 2.0 license",
        ),
        spdx_ids=("Apache-2.0",),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0"),
        ("If a copy of the MPL was not distributed with this file",),
        ("MPL-2.0",),
    ),
    "GPL": LicenceFamily(
        (
            "GNU General Public License",
            "GNU General Public Licence",
            "GNU GPL",
            "GPL license",
            "GPLv2",
            "GPLv3",
        ),
        spdx_ids=("GPL-2.0", "GPL-3.0"),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPLv3",
        ),
        spdx_ids=("LGPL-2.1", "LGPL-3.0"),
    ),
    "AGPL": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
        spdx_ids=("AGPL-3.0",),
    ),
    "CC-BY": LicenceFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "CC BY license",
            "Creative Commons Attribution 4.0 International",
        ),
        badges=True,
    ),
    "CC-BY-SA": LicenceFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike",
        ),
        badges=True,
    ),
    "CC-BY-ND": LicenceFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
            "Creative Commons Attribution-NoDerivatives",
        ),
        badges=True,
    ),
    "CC-BY-NC": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA",
            "CC BY-NC-ND 3.0",
            "Creative Commons Attribution-NonCommercial",
        ),
        badges=True,
    ),
    "Public-Domain": LicenceFamily(
        ("CC0 1.0", "CC0 license", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
            "This work is in the public domain",
        ),
    ),
    "Proprietary": LicenceFamily(
        ("proprietary license", "End User License Agreement"),
        (
            *RIGHTS_RESERVED_NOTICES,
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
}

# Real licences outside the listed families, used in training so the classifier doesn't map every licence to a known one.
UNLISTED_FAMILY = LicenceFamily(
    (
        *(
            "ISC License",
            "zlib License",
            "Boost Software License",
            "Artistic License 2.0",
            "Eclipse Public License",
        ),
        *(
            "Common Development and Distribution License",
            "European Union Public Licence",
            "SIL Open Font License",
        ),
        *(
            "Open Government Licence",
            "Python Software Foundation License",
            "Academic Free License 3.0",
        ),
        *(
            "Microsoft Public License",
            "Open Database License",
            "LaTeX Project Public License",
            "PostgreSQL License",
        ),
        *(
            "GNU Free Documentation License",
            "Common Public License",
            "Educational Community License, Version 2.0",
        ),
    ),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications",
    ),
    (
        "ISC",
        "Zlib",
        "BSL-1.0",
        "EPL-2.0",
        "CDDL-1.0",
        "EUPL-1.2",
        "Artistic-2.0",
        "AFL-3.0",
    ),
)

# Templates for licence grant sentences; the placeholder is the licence name.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under the {}.",
    "Released under {}.",
    "Distributed under the terms of the {}, version 2 or later.",
    "This work is licensed under a {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}, version 3.",
    "You should have received a copy of the {} along with this program.",
    "These materials are made available under the terms of the {}.",
    "Except where otherwise noted, the content of this site is covered by the {}.",
    "The contents of this file are subject to the {}.",
    "You may use the package under either the {}, at your option.",
    "Our documentation is published under the {}.",
    "The authors provide these tools under the {}, without any warranty.",
)

# Synthetic sentences that share vocabulary with licence notices but grant no licence.
HARD_NEGATIVES = (
    "You need a driving license to rent a car in the city.",
    "The pub is licensed to sell wine under the new law.",
    "She studied physics at MIT before she moved to a public school.",
    "Wir fahren mit dem Zug, und alle haben die gleichen Rechte.",
    "Tous les enfants ont des droits, et les places sont réservés.",
    "Todos los niños tienen derechos, y los asientos están reservados.",
    "The Apache lived in the south west, and the web server is named after them.",
    "The museum is open to the general public, free of charge, from 2.0 to 4.0 hours a day.",
    "A gnu is a lesser known antelope that any person can see in the library book.",
    "All seats are reserved for members, and human rights are for all.",
    "Please CC me by Friday with a copy of this file.",
    "The commons were a creative place in the 2nd century, though attribution is hard.",
    "Version 3.0 of the program was released under great pressure.",
    "This work is in progress, and the source code can be found in the appendix.",
    "The domain name was dedicated to public transport in Raleigh, NC and Adelaide, SA.",
    "Permission was granted to use the hall without prior notice.",
    "The software runs on BSD and in the Mozilla browser, with or without modification.",
    "No part of the island may be entered, and camping is strictly prohibited.",
    "Under the terms of the agreement, the end user shall be included in all talks.",
    "You should have received the publication; additional copies were distributed at zero cost.",
    "Copyright is one of several international forms of proprietary right.",
    "The licence fee was not raised, and you can modify or redistribute the hours later.",
)
