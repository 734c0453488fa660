"""Schemas for scraped result pages and the listing rows flattened from them."""

from typing import NamedTuple


class PayloadField(NamedTuple):
    """Mapping from a listing's JSON key to a table column. Nested keys use dot notation, such as `a.b`."""

    key: str
    column: str
    type: str = "string"


# Top-level JSON key that holds a page's listings.
LISTINGS_KEY = "resultList"

# The 68 listing fields with their source JSON keys, in table column order.
PAYLOAD_FIELDS = (
    PayloadField("id", "listing_id"),
    PayloadField("encId", "enc_id"),
    PayloadField("url", "url"),
    PayloadField("seoURL", "seo_url"),
    PayloadField("propertyTitle", "property_title"),
    PayloadField("ctName", "city_name"),
    PayloadField("loc", "locality_id", "bigint"),
    PayloadField("lmtDName", "locality_name"),
    PayloadField("locSeoName", "locality_seo_name"),
    PayloadField("defaultAdddressGoogle", "address_google"),
    PayloadField("catAdd1", "address_full"),
    PayloadField("landmark", "landmark"),
    PayloadField("pmtLat", "latitude", "double"),
    PayloadField("pmtLong", "longitude", "double"),
    PayloadField("landmarkDetails", "landmark_details", "array<string>"),
    PayloadField("price", "price", "bigint"),
    PayloadField("priceD", "price_display"),
    PayloadField("sqFtPrice", "sqft_price", "double"),
    PayloadField("minPrice", "min_price", "bigint"),
    PayloadField("maxPrice", "max_price", "bigint"),
    PayloadField("caSqFt", "covered_area_sqft", "double"),
    PayloadField("coveredArea", "covered_area_raw"),
    PayloadField("carpetArea", "carpet_area_raw"),
    PayloadField("carpAreaUnit", "carpet_area_unit"),
    PayloadField("propTypeD", "property_type"),
    PayloadField("bedroomD", "bedrooms"),
    PayloadField("bathD", "bathrooms"),
    PayloadField("balconiesD", "balconies"),
    PayloadField("adroomD", "additional_room"),
    PayloadField("floorNo", "floor_no"),
    PayloadField("floors", "total_floors"),
    PayloadField("facingD", "facing"),
    PayloadField("flooringTyD", "flooring_type"),
    PayloadField("furnishedD", "furnished_status"),
    PayloadField("transactionTypeD", "transaction_type"),
    PayloadField("transType", "transaction_category"),
    PayloadField("possStatusD", "possession_status"),
    PayloadField("availableFrom", "available_from"),
    PayloadField("acD", "age_of_construction"),
    PayloadField("OwnershipTypeD", "ownership_type"),
    PayloadField("waterStatus", "water_status"),
    PayloadField("powerStatusD", "power_status"),
    PayloadField("postDateT", "posted_date_raw"),
    PayloadField("postedLabelD", "posted_label"),
    PayloadField("lastAccessDate", "last_access_date_raw"),
    PayloadField("modifiedDate", "modified_date_raw"),
    PayloadField("lCtDate", "last_contacted_date_raw"),
    PayloadField("userType", "user_type"),
    PayloadField("oid", "owner_id"),
    PayloadField("oname", "owner_name"),
    PayloadField("companyname", "company_name"),
    PayloadField("contName", "contact_name"),
    PayloadField("reraValidity", "rera_validity"),
    PayloadField("devId", "dev_id"),
    PayloadField("devName", "dev_name"),
    PayloadField("prjname", "project_name"),
    PayloadField("projectSocietyLink", "project_society_link"),
    PayloadField("psmid", "psm_id"),
    PayloadField("psmAdd", "psm_address"),
    PayloadField("image", "image"),
    PayloadField("imgCt", "image_count", "int"),
    PayloadField("allImgPath", "all_image_paths", "array<string>"),
    PayloadField("amenities", "amenities"),
    PayloadField("luxAmenitiesD", "lux_amenities"),
    PayloadField("psmAmenDesc", "psm_amenity_desc", "array<string>"),
    PayloadField("auto_desc", "auto_desc"),
    PayloadField("seoDesc", "seo_desc"),
    PayloadField("dtldesc", "detail_desc"),
)

# Source file metadata columns included in every listing row.
FILE_COLUMNS = {
    "source_file_name": "string",
    "source_file_path": "string",
    "source_file_size": "bigint",
    "source_file_modification_time": "timestamp",
    "source_city": "string",
    "source_name": "string",
    "source_type": "string",
    "ingestion_time": "timestamp",
}

# Event time (when a listing was observed), as opposed to ingestion time.
SEEN_AT = "source_file_modification_time"

# Names and types of the 76 columns of a flattened listing.
FLATTENED_COLUMNS = {
    **FILE_COLUMNS,
    **{field.column: field.type for field in PAYLOAD_FIELDS},
}

# Columns stored in tables but excluded from queries that return full listings.
SECONDARY_COLUMNS = (
    "seo_url",
    "locality_seo_name",
    "address_full",
    "price_display",
    "min_price",
    "max_price",
    "covered_area_raw",
    "additional_room",
    "flooring_type",
    "transaction_category",
    "age_of_construction",
    "water_status",
    "power_status",
    "posted_label",
    "last_access_date_raw",
    "last_contacted_date_raw",
    "contact_name",
    "rera_validity",
    "project_society_link",
    "psm_address",
    "psm_amenity_desc",
)
