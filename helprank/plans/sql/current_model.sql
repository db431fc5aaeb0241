SELECT tensor, row_no, weights::DOUBLE[] AS weights FROM model_weights WHERE model_version = '31052024_231208'
