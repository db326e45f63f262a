SELECT property_code FROM material_codes
