"""The retail star schema as lazy DataFrame plans over the source extracts."""
