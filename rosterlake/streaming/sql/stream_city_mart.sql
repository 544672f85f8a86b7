SELECT * FROM $build_city_mart
