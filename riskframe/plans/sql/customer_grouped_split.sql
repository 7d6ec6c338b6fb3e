-- Whole customers to one side: test when the seeded hash of the id mod 100 is below 20.
SELECT TransactionId, ingested_at, CustomerId,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(CustomerId AS VARCHAR)), 1, 15)) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM transactions WHERE CustomerId IS NOT NULL
