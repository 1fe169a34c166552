"""Licence wording as templates: [..] is optional, {n} stands for up to n replaceable words."""

TEMPLATES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of {6} software and associated"
        " documentation files (the {4}), to deal in the {4} without restriction, including without limitation the"
        " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the {4}, and to"
        " permit persons to whom the {4} is furnished to do so, subject to the following conditions: The above"
        " copyright notice and this permission notice [(including the next paragraph)] shall be included in all"
        " copies or substantial portions of the {4}.",
        "Released under the MIT License",
        "[This {3} is] licensed under the MIT License",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "bsd-2-clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: [1.] Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form must"
        " reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution.",
    ),
    "bsd-3-clause": (
        "Neither the name of {12} nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission.",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 [(the {2})]",
    ),
    "gpl": (
        "[This {3} is] licensed under the GNU General Public License [, version {2}]",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "cc-by-nc": ("Licensed under [a] [Creative Commons] CC BY-NC [{2}]",),
    "all-rights-reserved": ("All rights reserved",),
}

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
