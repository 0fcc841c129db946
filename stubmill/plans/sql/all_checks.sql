-- Every check of every layer.
FROM ${staging_layer_build} UNION ALL FROM ${intermediate_layer_build} UNION ALL FROM ${marts_layer_build}
