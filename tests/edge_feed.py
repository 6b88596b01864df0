"""A hand-written feed of eleven raw documents covering the edge cases.

Every document is made up for the tests; ids, vendors and dates are invented.
"""

EDGE_DOCUMENTS = [
    '{"cveMetadata":{"cveId":"CVE-2024-0001","state":"PUBLISHED","datePublished":"2024-01-15T10:00:00.000Z","dateReserved":"2024-01-05T10:00:00Z","dateUpdated":"2024-02-01T00:00:00Z"},"containers":{"cna":{"descriptions":[{"lang":"es","value":"primero"},{"lang":"en","value":"second"}],"metrics":[{"cvssV3_1":{"baseScore":9.8,"baseSeverity":"CRITICAL"}}],"affected":[{"vendor":"acme","product":"a","versions":[{"version":"1.0","status":"affected"}]},{"vendor":"globex","product":"b"}]}}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0002","state":"PUBLISHED","datePublished":"2024-04-02T00:01:00Z","dateReserved":"2024-04-01T23:59:00Z"},"containers":{"cna":{"metrics":[{"cvssV3_0":{"baseScore":7.5,"baseSeverity":"HIGH"}}],"affected":[{"vendor":"acme","product":"a"},{"vendor":"acme","product":"a"}]}}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0003","state":"PUBLISHED","datePublished":"2024-07-10T08:00:00"},"containers":{"cna":{"descriptions":[],"metrics":[{"cvssV2_0":{"baseScore":5}}],"affected":[{"product":"c"}]}}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0004","state":"PUBLISHED","datePublished":"2024-10-01T09:00:00Z","dateReserved":"2024-10-01T10:00:00Z"},"containers":{"cna":{"metrics":[{"other":{"type":"note"}},{"cvssV3_1":{"baseScore":8.8,"baseSeverity":"HIGH"}}],"affected":[{"vendor":"n/a","product":"n/a"}]}}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0005","state":"REJECTED","datePublished":"2024-12-20T00:00:00Z","dateReserved":"2024-12-01T00:00:00Z"}}',
    '{"cveMetadata":{"cveId":"CVE-2023-0006","state":"PUBLISHED","datePublished":"2023-12-31T23:30:00-05:00","dateReserved":"2023-12-30T00:00:00Z"},"containers":{"cna":{"metrics":[{"cvssV3_1":{"baseScore":3.1,"baseSeverity":"LOW"},"cvssV3_0":{"baseScore":6.1,"baseSeverity":"MEDIUM"}}],"affected":[{},{"vendor":"Acme"}]}}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0007","state":"PUBLISHED","datePublished":"2024-02-29T12:00:00Z","dateReserved":"2024-02-29T12:00:00Z"},"containers":{"cna":{"metrics":[{"cvssV3_1":{"baseScore":0.0,"baseSeverity":"NONE"}}],"affected":[]}}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0008","state":"PUBLISHED","datePublished":"2024-12-31T23:30:00-05:00"}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0009","state":"REJECTED"}}',
    '{"cveMetadata":{"cveId":"CVE-2024-0010","state":"PUBLISHED","datePublished":"not-a-date"}}',
    "{bad",
]


def edge_feed(spark, documents=None):
    rows = [(d,) for d in (EDGE_DOCUMENTS if documents is None else documents)]
    return spark.createDataFrame(rows, "json_data string")
