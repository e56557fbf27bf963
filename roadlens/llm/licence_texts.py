"""Wordings by which works state their licence: (identifier, text). Names and years are left out."""

import pkgutil
from functools import cache

PERMISSION_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

PERMISSION_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

CONDITIONS_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

NOTICE_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

NOTICE_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

NOTICE_GNU = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published
by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

NOTICE_GPL_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License version {} as published by the Free Software Foundation."""

NOTICE_GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {} or any later version published by the Free Software Foundation"""

NOTICE_EPL_1 = """All rights reserved. This program and the accompanying materials are made available under the terms of the
Eclipse Public License v1.0 which accompanies this distribution, and is available at
http://www.eclipse.org/legal/epl-v10.html"""

NOTICE_EPL_2 = """This program and the accompanying materials are made available under the terms of the Eclipse Public License
2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""

NOTICE_BOOST = """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
https://www.boost.org/LICENSE_1_0.txt)"""

NOTICE_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

NOTICE_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

#: Creative Commons licences with their names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

GNU_LICENCES = [
    ("LGPL-2.0", "Library General Public License", 2),
    ("LGPL-2.1", "Lesser General Public License", 2.1),
    ("LGPL-3.0", "Lesser General Public License", 3),
    ("AGPL-3.0", "Affero General Public License", 3),
]

#: Notices and one-line statements.
TEMPLATES = [
    ("MIT", PERMISSION_MIT),
    ("ISC", PERMISSION_ISC),
    ("BSD", CONDITIONS_BSD),
    ("Apache-2.0", NOTICE_APACHE),
    ("GPL-1.0", NOTICE_GPL.format(1)),
    ("GPL-2.0", NOTICE_GPL.format(2)),
    ("GPL-2.0", NOTICE_GPL_ONLY.format(2)),
    ("GPL-3.0", NOTICE_GPL_ONLY.format(3)),
    ("GPL-3.0", NOTICE_GPL.format(3)),
    *((name, NOTICE_GNU.format(work, title, version)) for work in ("program", "library") for name, title, version in GNU_LICENCES),
    ("GFDL-1.1", NOTICE_GFDL.format(1.1)),
    ("GFDL-1.2", NOTICE_GFDL.format(1.2)),
    ("GFDL-1.3", NOTICE_GFDL.format(1.3)),
    ("EPL-1.0", NOTICE_EPL_1),
    ("EPL-2.0", NOTICE_EPL_2),
    ("BSL-1.0", NOTICE_BOOST),
    ("MPL-2.0", NOTICE_MPL),
    ("Unlicense", NOTICE_UNLICENSE),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Licensed under the BSD License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in CREATIVE_COMMONS),
    *((f"CC-{kind}-4.0", f"Creative Commons {name} 4.0 International License") for kind, name in CREATIVE_COMMONS.items()),
    ("all-rights-reserved", "All rights reserved."),
]

#: Licences whose full texts, without their instructions for use, lie in ``full_licences``.
FULL_LICENCES = [
    "AGPL-3.0", "Apache-2.0", "Artistic-1.0-Perl", "BSL-1.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
    "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "Zlib", *(f"CC-{kind}-4.0" for kind in CREATIVE_COMMONS),
]


@cache
def all_templates() -> list[tuple[str, str]]:
    """``TEMPLATES`` and the full texts."""
    read = lambda name: pkgutil.get_data(__package__, f"full_licences/{name}.txt").decode()
    return [*TEMPLATES, *((name, read(name)) for name in FULL_LICENCES)]
