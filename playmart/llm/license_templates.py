"""Templates for common license names and notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A template of at least two words. Matching is fuzzy except for ``key_phrases``, which default to the full text."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the most common licenses.
BASE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Additional license names, URLs and distinctive sentences from the standard public notices.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ("required by applicable law", "without warranties or conditions"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "permitted provided"),
    ),
    LicenseTemplate("bsl", "Boost Software License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by", "creativecommons.org/licenses/by"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc", "creativecommons.org/licenses/by-nc"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nd", "creativecommons.org/licenses/by-nd"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "creativecommons.org/licenses/by-sa"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc0", "creativecommons.org/publicdomain/zero"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl", "GNU GPL"),
    LicenseTemplate("gpl", "GNU General Public Licence"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "GNU Library General Public License"),
    LicenseTemplate("mit", "MIT Licence"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("proprietary", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("granted to anyone", "redistribute it freely"),
    ),
)
