"""Standard license notices and common one-line variants, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.operators.distributed import constant_array

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NOTICE_TEXTS = (
    ("LicenseRef-Proprietary", "All rights reserved."),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx_id, f"{name}, version {version}")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (
            spdx_id,
            f"{name} as published by the Free Software Foundation, either version {version} of the License",
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS_TERMS),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
    ),
)
NOTICES = (
    *_NOTICE_TEXTS,
    *((spdx_id, f"License-Identifier: {spdx_id}") for spdx_id in dict(_NOTICE_TEXTS)),
)


def common_notices(spark: SparkSession) -> DataFrame:
    """Return :data:`NOTICES` as a DataFrame of ``(license, text)`` templates."""
    rows = [{"license": spdx_id, "text": text} for spdx_id, text in NOTICES]
    notices = constant_array(rows, "struct<license: string, text: string>")
    return spark.range(1, numPartitions=1).select(F.inline(notices))
