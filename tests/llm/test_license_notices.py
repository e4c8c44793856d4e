"""Published license notices are recognised, and no longer once a mandatory word is another."""

from __future__ import annotations

import pytest

from tagspark.llm.licenses import compile_templates, matches, PLAIN, TEMPLATES

# Label, notice as its license publishes it, and a mandatory word of it.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance", "Apache"),
    ("apache", "The ASF licenses this file\nto you under the Apache License, Version 2.0 (the\n\"License\")", "file"),
    ("gpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3", "modify"),
    ("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", "Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation", "Lesser"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "Affero"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including", "restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:", "binary"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "fee"),
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES", "purpose"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "Mozilla"),
    ("mpl", "The contents of this file are subject to the Mozilla Public License Version 1.1", "Public"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "materials"),
    ("boost", "Distributed under the Boost Software License, Version 1.0.", "Boost"),
    ("unlicense", "This is free and unencumbered software released into the public domain.", "released"),
    ("zlib", "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable for any damages\narising from the use of this software.", "liable"),
    ("cddl", "The contents of this file are subject to the terms of the Common Development and Distribution License", "Common"),
    ("eupl", "Licensed under the EUPL, Version 1.2 or later", "EUPL"),
    ("artistic", "it may be distributed under the terms of the Artistic License", "Artistic"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "waived"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Attribution"),
    ("cc-by-sa", "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", "ShareAlike"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Commons"),
]


def labels(text: str) -> set[str]:
    words = text.encode().translate(PLAIN).split()
    return matches(words, compile_templates(TEMPLATES))


@pytest.mark.parametrize("label,notice,word", NOTICES)
def test_notice_is_recognised_unless_a_word_is_changed(label, notice, word):
    assert labels(f"Copyright someone.\n{notice}\nMore text follows.") == {label}
    assert labels(notice.replace(word, "other")) == set()
