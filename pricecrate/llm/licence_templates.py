"""Text templates for licence detection. These are reference data, not the licence terms of this package."""

from typing import NamedTuple


class Template(NamedTuple):
    """Assigns ``label`` to texts matching at least ``min_percent`` of the words in ``wording``; 100 allows no gaps."""

    label: str
    wording: str
    min_percent: int = 100


# Short phrases that identify a licence family.
BASE_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Names and identifiers of specific licences.
LICENCE_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2.0", "Mozilla Public License 2.0"),
)

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {third_clause}
    This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version. This program is distributed in the hope that it will be useful, but without any warranty;
    without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU {name}
    for more details.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied.
    See the License for the specific language governing permissions and limitations under the License.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
    for any purpose, commercial or non-commercial, and by any means.
"""

# Grant clauses and standard notices of common licences, which files often quote with minor variations.
LICENCE_NOTICES = (
    Template(
        "agpl", _GNU.format(name="Affero General Public License", version="3"), 60
    ),
    Template("apache-2.0", _APACHE, 60),
    Template("bsd-2-clause", _BSD.format(third_clause=""), 60),
    Template("bsd-3-clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE), 60),
    Template("gpl-2.0", _GNU.format(name="General Public License", version="2"), 60),
    Template("gpl-3.0", _GNU.format(name="General Public License", version="3"), 60),
    Template("isc", _ISC, 60),
    Template(
        "lgpl", _GNU.format(name="Lesser General Public License", version="3"), 60
    ),
    Template(
        "lgpl", _GNU.format(name="Lesser General Public License", version="2.1"), 60
    ),
    Template("mit", _MIT, 60),
    Template("mpl-2.0", _MOZILLA, 60),
    Template("unlicense", _UNLICENSE, 60),
)

TEMPLATES = (*BASE_PHRASES, *LICENCE_NAMES, *LICENCE_NOTICES)
