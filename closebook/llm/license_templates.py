"""Default templates for licence scanning, each with its SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

# The operative passages of the licences' published texts and standard headers.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_LICENSE_EXCERPTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either
        in source code form or as a compiled binary, for any purpose, commercial or non-commercial,
        and by any means.""",
}
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version."""

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License 2.0",
}
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def standard_templates() -> Iterator[tuple[str, str]]:
    """Yield (licence id, template text) pairs.

    One-line templates start at "under" so that they match regardless of the preceding verb.
    """
    yield from _LICENSE_EXCERPTS.items()
    for license_id, name in _LICENSE_NAMES.items():
        yield license_id, f"under {name}"
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            license_id = f"{family}-{float(version)}"
            yield license_id, f"under the {name}, version {version}"
            yield f"{license_id}-or-later", _GNU_HEADER.format(
                name=name, version=version
            )
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            yield f"CC-{code}-{version}", f"under CC {code} {version}"
            yield f"CC-{code}-{version}", f"Creative Commons {terms} {version}"
