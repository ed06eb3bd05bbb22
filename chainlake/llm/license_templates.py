"""Templates for detecting common licenses by name or by standard notice text."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license `label`. A match needs a word-level similarity of at least `min_similarity`."""

    label: str
    text: str
    min_similarity: float = 0.8


LICENSE_NAMES = (
    Template("mit", "MIT License", 1.0),
    Template("apache", "Apache License", 1.0),
    Template("gpl", "General Public License", 1.0),
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
as published by the Free Software Foundation"""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software"""

_GNU_FAMILY = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}

# Maps Creative Commons license codes to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

LICENSE_NOTICES = (
    Template("mit", _MIT_GRANT),
    Template("apache", _APACHE_NOTICE),
    *(Template(label, _GNU_NOTICE.format(kind)) for label, kind in _GNU_FAMILY.items()),
    *(
        Template(label, f"licensed under the GNU {kind} Public License")
        for label, kind in _GNU_FAMILY.items()
    ),
    Template("bsd-2-clause", _BSD_TWO_CLAUSES),
    Template("bsd-3-clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template("isc", _ISC_GRANT),
    Template("mpl", _MOZILLA_NOTICE),
    Template("unlicense", _UNLICENSE_GRANT),
    *(
        Template(f"cc-{code}", f"licensed under CC {code}", 1.0)
        for code in _CREATIVE_COMMONS
    ),
    *(
        Template(f"cc-{code}", f"Creative Commons {name}", 1.0)
        for code, name in _CREATIVE_COMMONS.items()
    ),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template("all-rights-reserved", "All rights reserved", 1.0),
)
