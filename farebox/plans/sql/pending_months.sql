SELECT * FROM lake_manifest WHERE object_key NOT IN (SELECT key FROM lake_objects)
