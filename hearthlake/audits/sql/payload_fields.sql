WITH pages AS (
    SELECT file_path, modified_time, json_extract(try_cast(content AS JSON), '$.resultList[*]') AS elements
    FROM landed_files WHERE file_path LIKE '%.json'
), listings AS (
    SELECT file_path, modified_time, generate_subscripts(elements, 1) - 1 AS listing_index, unnest(elements) AS listing
    FROM pages
), fields AS (
    SELECT * EXCLUDE (listing), unnest(json_keys(listing)) AS payload_key, unnest(json_extract(listing, '$.*')) AS value
    FROM listings WHERE json_type(listing) = 'OBJECT'
)
SELECT *,
    CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
    CASE WHEN payload_key IN ('loc', 'price', 'minPrice', 'maxPrice') THEN 'bigint'
        WHEN payload_key IN ('imgCt') THEN 'int'
        WHEN payload_key IN ('pmtLat', 'pmtLong', 'sqFtPrice', 'caSqFt') THEN 'double'
        WHEN payload_key IN ('landmarkDetails', 'allImgPath', 'psmAmenDesc') THEN 'array'
        WHEN payload_key IN (
            'id', 'encId', 'url', 'seoURL', 'propertyTitle', 'ctName', 'lmtDName', 'locSeoName',
            'defaultAdddressGoogle', 'catAdd1', 'landmark', 'priceD', 'coveredArea', 'carpetArea',
            'carpAreaUnit', 'propTypeD', 'bedroomD', 'bathD', 'balconiesD', 'adroomD', 'floorNo', 'floors',
            'facingD', 'flooringTyD', 'furnishedD', 'transactionTypeD', 'transType', 'possStatusD',
            'availableFrom', 'acD', 'OwnershipTypeD', 'waterStatus', 'powerStatusD', 'postDateT',
            'postedLabelD', 'lastAccessDate', 'modifiedDate', 'lCtDate', 'userType', 'oid', 'oname',
            'companyname', 'contName', 'reraValidity', 'devId', 'devName', 'prjname', 'projectSocietyLink',
            'psmid', 'psmAdd', 'image', 'amenities', 'luxAmenitiesD', 'auto_desc', 'seoDesc', 'dtldesc'
        ) THEN 'string' END AS declared_type
FROM fields
