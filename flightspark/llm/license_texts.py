"""Names and standard notices of common public licenses, used as templates by the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A `text` that identifies the license `label`.

    If `whole` is set, only the full phrase matches, and every occurrence is reported.
    """

    label: str
    text: str
    whole: bool = False


# Names of the four most common licenses.
CORE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", whole=True),
    LicenseTemplate("apache", "Apache License", whole=True),
    LicenseTemplate("cc-by", "CC BY", whole=True),
    LicenseTemplate("mit", "MIT License", whole=True),
)

ADDITIONAL_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", whole=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", whole=True),
    LicenseTemplate("gfdl", "GNU Free Documentation License", whole=True),
    LicenseTemplate("mpl", "Mozilla Public License", whole=True),
    LicenseTemplate("epl", "Eclipse Public License", whole=True),
    LicenseTemplate("bsd", "BSD License", whole=True),
    LicenseTemplate("isc", "ISC License", whole=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution", whole=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", whole=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", whole=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", whole=True),
    LicenseTemplate("cc0", "CC0 1.0", whole=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", whole=True),
)

# Grant clauses from the standard license notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    LicenseTemplate(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    LicenseTemplate(
        "lgpl",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    LicenseTemplate(
        "agpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = (*CORE_NAMES, *ADDITIONAL_NAMES, *NOTICES)
