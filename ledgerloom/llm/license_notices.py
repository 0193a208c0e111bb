"""Notices of licences: how texts name them, the usual file headers, and telling passages of the full texts.

What stands in braces has to be found word by word; it tells a licence from
others with nearly the same text.  A full text is known by its passages, so it
is also found if other parts of it are missing.
"""

from __future__ import annotations

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU General}} Public License "
    "as published by the Free Software Foundation, either {{version {0}}} of the License, or (at your option) any later version")
_GPL_ONLY_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {{GNU General}} Public License "
    "{{version {0}}} as published by the Free Software Foundation")


def _named(*names: str) -> tuple[str, ...]:
    return tuple(f"{before} {name}" for name in names for before in ("under the", "under", "terms of the", "license:"))


def _gpl(version: int) -> tuple[str, ...]:
    names = (f"GNU General Public License {v}" for v in (
        f"version {version}", f"version {version}.0", f"v{version}", f"v{version}.0", f"{version}", f"{version}.0"))
    short = (f"GNU GPL {v}" for v in (f"version {version}", f"v{version}", f"{version}"))
    return (*_named(*names, *short, f"GPL version {version}", f"GPLv{version}", f"GPL v{version}", f"GPL-{version}.0"),
            f"version {version} of the GNU General Public License", _GPL_HEADER.format(version), _GPL_ONLY_HEADER.format(version),
            *(f"SPDX-License-Identifier: GPL-{version}.0{end}" for end in ("", "-only", "-or-later")))


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    return (f"Licensed under CC {short} 4.0", *_named(f"CC {short} 4.0"), f"Creative Commons {long} 4.0 International",
            f"Creative Commons {long} 4.0 License", f"{long} 4.0 International Public License", f"creativecommons.org/licenses/{short}/4.0",
            f"SPDX-License-Identifier: CC-{short}-4.0")


#: By the usual short name of the licence.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        *_named("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0"),
        "SPDX-License-Identifier: Apache-2.0",
        "apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License",
    ),
    "MIT": (
        "Released under the MIT License",
        *_named("MIT License", "MIT licence"),
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be {included in} all copies or substantial portions of the Software",
    ),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3",
        *_gpl(3),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "The {GNU General} Public License is a free, copyleft license for software and other kinds of works",
        "By contrast, the {GNU General Public License is} intended to guarantee your freedom to share and change {all versions} of a program--to "
        "make sure it remains free software for all its users",
    ),
    "GPL-2.0": (
        "licensed under the GNU General Public License, version 2",
        *_gpl(2),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "By contrast, the {GNU General Public License is} intended to guarantee your freedom to share and change {free software}--to make sure "
        "the software is free for all its users",
        "You may copy and distribute verbatim copies of the {Program's source} code as you receive it, in any medium, provided that you "
        "conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of warranty",
    ),
    "MPL-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        *_named("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
        "SPDX-License-Identifier: MPL-2.0",
        "mozilla.org/MPL/2.0",
        "Mozilla Public License Version 2.0",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        *_named("BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License"),
        "SPDX-License-Identifier: BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
}
