"""License name and notice templates used by the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label, the text to match and the minimum similarity; 1 requires a word-for-word match."""

    label: str
    text: str
    min_similarity: float = 1.0


# The names of the four most common license families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# The names of other licenses, and of variants that restrict use.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("proprietary", "All rights reserved"),
)

_NOTICE_MIN_SIMILARITY = 0.7

# The opening sentences of standard license notices. Fuzzy-matched because files often quote them with small changes.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        _NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        _NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        _NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        _NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        _NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        _NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        _NOTICE_MIN_SIMILARITY,
    ),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
