-- The rows of `to_split`, each with its parcel's split.
SELECT * EXCLUDE (u), CASE WHEN u < 0.56 THEN 'train' WHEN u < 0.8 THEN 'validate' ELSE 'test' END AS split
FROM (SELECT *, CAST('0x' || md5('42:' || parcelid)[:8] AS BIGINT) / 2 ** 32 AS u FROM to_split)
